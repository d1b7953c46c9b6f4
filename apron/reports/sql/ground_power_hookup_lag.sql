WITH hookups AS (
    SELECT
        airline_id,
        (
            SELECT min(greatest(date_diff('second', on_block_time, event_start_time), 0)) / 60
            FROM sessions AS s
            WHERE type_of_event = 'GPU' AND operation_flag = 'normal'
                AND s.airline_id = stays.airline_id AND s.gate_id = stays.gate_id
                AND event_start_time < off_block_time AND event_end_time > on_block_time
        ) AS lag
    FROM stays
    WHERE airline_id IS NOT NULL AND gate_id IS NOT NULL
)
SELECT
    airline_id,
    count(*) AS stays,
    count(lag) AS connected_stays,
    list(lag ORDER BY lag)[(count(lag) + 1) // 2] AS median_lag_mins,
    list(lag ORDER BY lag)[(count(lag) * 9 + 9) // 10] AS p90_lag_mins
FROM hookups
GROUP BY airline_id
