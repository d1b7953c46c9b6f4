WITH board AS (
    SELECT
        flight_id,
        any_value(
            COLUMNS('airline_id|gate_id|time_of_departure|(down|block|off)_time')
            ORDER BY
                received_at DESC,
                COLUMNS('airline_id|gate_id|time_of_departure|(down|block|off)_time') DESC
        ),
        count(*) AS messages
    FROM measured_flights
    WHERE flight_id IS NOT NULL AND received_at IS NOT NULL
    GROUP BY flight_id
)
SELECT
    flight_id, airline_id, gate_id,
    estimated_time_of_departure, touch_down_time, on_block_time, off_block_time, take_off_time,
    CASE
        WHEN take_off_time IS NOT NULL THEN 'departed'
        WHEN off_block_time IS NOT NULL THEN 'taxiing_out'
        WHEN on_block_time IS NOT NULL THEN 'at_gate'
        WHEN touch_down_time IS NOT NULL THEN 'landed'
        ELSE 'scheduled'
    END AS status,
    messages
FROM board
