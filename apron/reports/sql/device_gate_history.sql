WITH islands AS (
    SELECT
        *,
        dense_rank() OVER (
            PARTITION BY type_of_event, device_id ORDER BY event_start_time, gate_id
        ) AS place,
        place - dense_rank() OVER (
            PARTITION BY type_of_event, device_id, gate_id ORDER BY event_start_time
        ) AS island
    FROM sessions
    WHERE device_id IS NOT NULL AND gate_id IS NOT NULL AND event_start_time IS NOT NULL
)
SELECT
    type_of_event,
    device_id,
    (row_number() OVER in_order)::INT AS placement,
    gate_id,
    min(event_start_time) AS valid_from,
    lead(min(event_start_time)) OVER in_order AS valid_to,
    count(*) AS sessions
FROM islands
GROUP BY type_of_event, device_id, gate_id, island
WINDOW in_order AS (PARTITION BY type_of_event, device_id ORDER BY min(place))
