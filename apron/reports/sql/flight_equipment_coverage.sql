WITH pieces AS (
    SELECT
        stays.*,
        type_of_event,
        greatest(event_start_time, on_block_time) AS since,
        least(event_end_time, off_block_time) AS until
    FROM stays
    LEFT JOIN sessions AS s
        ON s.airline_id = stays.airline_id AND s.gate_id = stays.gate_id
        AND operation_flag = 'normal'
        AND event_start_time < off_block_time AND event_end_time > on_block_time
),
additions AS (
    SELECT
        *,
        greatest(date_diff('second', greatest(since, max(until) OVER earlier), until), 0) AS added
    FROM pieces
    WINDOW earlier AS (
        PARTITION BY flight_id, airline_id, gate_id, on_block_time, off_block_time, type_of_event
        ORDER BY since ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    flight_id, airline_id, gate_id, on_block_time, off_block_time,
    date_diff('second', on_block_time, off_block_time) / 60 AS stand_mins,
    sum(if(type_of_event = 'GPU', added, 0)) / 60 AS gpu_mins,
    sum(if(type_of_event = 'PCA', added, 0)) / 60 AS pca_mins,
    stand_mins - gpu_mins AS unpowered_mins
FROM additions
GROUP BY flight_id, airline_id, gate_id, on_block_time, off_block_time
