WITH distinct_rows AS (
    SELECT *, [*COLUMNS('time')] AS times, count(*) AS copies
    FROM flight_schedule_data
    GROUP BY ALL
)
SELECT
    * EXCLUDE (times, copies),
    concat_ws(
        ',',
        if(flight_id IS NULL OR airline_id IS NULL OR gate_id IS NULL, 'missing_key', NULL),
        if(list_count(times) < 6, 'missing_time', NULL),
        if(estimated_time_of_departure < estimated_time_of_arrival, 'estimates_reversed', NULL),
        if(on_block_time < touch_down_time, 'parked_before_landing', NULL),
        if(off_block_time < on_block_time, 'left_before_parking', NULL),
        if(take_off_time < off_block_time, 'airborne_before_leaving', NULL),
        if(count(flight_id) OVER (PARTITION BY flight_id) > 1, 'conflicting_id', NULL)
    ) AS broken_rules,
    copies
FROM distinct_rows
QUALIFY broken_rules <> ''
