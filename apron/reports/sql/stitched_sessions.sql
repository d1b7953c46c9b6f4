WITH pieces AS (
    SELECT
        *,
        event_start_time > max(event_end_time) OVER (
            PARTITION BY type_of_event, device_id, airline_id, gate_id
            ORDER BY event_start_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) + INTERVAL 120 SECOND AS is_apart
    FROM sessions
    WHERE device_id IS NOT NULL AND airline_id IS NOT NULL AND gate_id IS NOT NULL
        AND usage_in_mins BETWEEN 0 AND 500
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (is_apart) OVER (
            PARTITION BY type_of_event, device_id, airline_id, gate_id ORDER BY event_start_time
        ) AS number
    FROM pieces
),
connections AS (
    SELECT
        type_of_event, device_id, airline_id, gate_id,
        min(event_start_time) AS connection_start,
        max(event_end_time) AS connection_end,
        count(*) AS pieces
    FROM numbered
    GROUP BY type_of_event, device_id, airline_id, gate_id, number
)
SELECT
    *,
    date_diff('second', connection_start, connection_end) / 60 AS usage_in_mins,
    if(usage_in_mins BETWEEN 5 AND 500, 'normal', 'abnormal') AS operation_flag
FROM connections
