WITH arrivals AS (
    SELECT
        type_of_event,
        received_at::DATE AS received_date,
        date_diff('second', event_end_time, received_at) / 60 AS lag,
        row_number() OVER (
            PARTITION BY feed, device_id, airline_id, gate_id, event_start_time, event_end_time
            ORDER BY received_at
        ) = 1 AS is_first
    FROM feed_rows
)
SELECT
    type_of_event,
    received_date,
    count(*) AS row_count,
    count(*) FILTER (is_first) AS new_sessions,
    count(*) FILTER (lag > 1440) AS late_rows,
    list(lag ORDER BY lag)[(count(lag) + 1) // 2] AS median_lag_mins,
    list(lag ORDER BY lag)[(count(lag) * 99 + 99) // 100] AS p99_lag_mins
FROM arrivals
GROUP BY type_of_event, received_date
