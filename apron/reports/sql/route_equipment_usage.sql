WITH attributed AS (
    SELECT s.*, source, destination
    FROM sessions AS s
    LEFT JOIN (
        SELECT airline_id, gate_id, take_off_time, date_trunc('second', COLUMNS('block'))
        FROM extract_flights
    ) AS f
        ON f.airline_id = s.airline_id AND f.gate_id = s.gate_id AND on_block_time < off_block_time
        AND event_start_time < off_block_time AND event_end_time > on_block_time
    LEFT JOIN local_routes AS r
        ON r.airline_id = f.airline_id AND r.take_off_time = f.take_off_time
        AND source IS NOT NULL AND destination IS NOT NULL
    WHERE operation_flag = 'normal'
    QUALIFY row_number() OVER (
        PARTITION BY s
        ORDER BY
            least(event_end_time, off_block_time) - greatest(event_start_time, on_block_time) DESC,
            f.take_off_time, source, destination
    ) = 1
)
SELECT
    source,
    destination,
    count(*) AS sessions,
    sum(if(type_of_event = 'GPU', usage_in_mins, 0)) AS gpu_mins,
    sum(if(type_of_event = 'PCA', usage_in_mins, 0)) AS pca_mins
FROM attributed
GROUP BY ALL
