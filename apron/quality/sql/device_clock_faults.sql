WITH first_arrivals AS (
    SELECT
        type_of_event,
        device_id,
        min(received_at) AS received,
        date_diff('second', received, event_end_time) / 60 AS ahead_mins,
        date_diff('second', event_start_time, received) > 365 * 86400 AS is_reset
    FROM feed_rows
    WHERE device_id IS NOT NULL
    GROUP BY type_of_event, device_id, airline_id, gate_id, event_start_time, event_end_time
)
SELECT
    type_of_event,
    device_id,
    count(*) AS sessions,
    count(*) FILTER (ahead_mins > 5) AS ahead_sessions,
    max(ahead_mins) FILTER (ahead_mins > 5) AS max_ahead_mins,
    count(*) FILTER (is_reset) AS reset_sessions,
    min(received) FILTER (ahead_mins > 5 OR is_reset) AS first_noticed,
    max(received) FILTER (ahead_mins > 5 OR is_reset) AS last_noticed
FROM first_arrivals
GROUP BY ALL
HAVING ahead_sessions + reset_sessions > 0
