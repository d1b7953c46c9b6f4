WITH judged_feeds AS (
    SELECT *, strftime(received_at, '%Y-%m') = '2026-05' AS in_may FROM feed_rows
),
outcomes AS (
    SELECT
        feed AS table_name,
        airline_id,
        CASE
            WHEN NOT in_may THEN 'other_month'
            WHEN airline_id IS NULL OR gate_id IS NULL THEN 'null_key'
            WHEN NOT EXISTS (
                FROM flight_schedule_data AS f
                WHERE f.airline_id = e.airline_id AND f.gate_id = e.gate_id
            ) THEN 'no_flight'
            WHEN row_number() OVER (
                PARTITION BY feed, in_may, device_id, airline_id, gate_id,
                    event_start_time, event_end_time
            ) > 1 THEN 'repeat'
            ELSE 'in_gold'
        END AS outcome,
        coalesce(date_diff('second', event_start_time, event_end_time), 0) AS seconds
    FROM judged_feeds AS e
    UNION ALL
    SELECT
        'location_reference_data',
        airline_id,
        CASE
            WHEN airline_id IS NULL OR take_off_time IS NULL THEN 'null_key'
            WHEN NOT EXISTS (
                FROM flight_schedule_data AS f
                WHERE f.airline_id = r.airline_id AND f.take_off_time = r.take_off_time
            ) THEN 'no_flight'
            WHEN row_number() OVER (PARTITION BY r) > 1 THEN 'repeat'
            ELSE 'in_gold'
        END,
        NULL
    FROM location_reference_data AS r
    UNION ALL
    SELECT
        'flight_schedule_data',
        airline_id,
        if(row_number() OVER (PARTITION BY f) > 1, 'repeat', 'in_gold'),
        NULL
    FROM flight_schedule_data AS f
)
SELECT table_name, airline_id, outcome, count(*) AS row_count, sum(seconds) / 60 AS usage_mins
FROM outcomes
GROUP BY ALL
