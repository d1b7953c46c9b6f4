WITH departures AS (
    SELECT DISTINCT gate_id, airline_id, take_off_time, source
    FROM flight_schedule_data JOIN location_reference_data USING (airline_id, take_off_time)
    WHERE source IS NOT NULL
),
gates AS (
    SELECT gate_id, source AS airport
    FROM departures
    GROUP BY gate_id, source
    QUALIFY row_number() OVER (PARTITION BY gate_id ORDER BY count(*) DESC, source) = 1
),
happenings AS (
    SELECT gate_id, on_block_time::DATE AS local_date, true AS is_flight, departure_late_secs
    FROM flights
    WHERE on_block_time IS NOT NULL
    UNION ALL BY NAME
    SELECT gate_id, event_start_time::DATE AS local_date, type_of_event, usage_in_mins
    FROM sessions
    WHERE operation_flag = 'normal'
)
SELECT
    airport,
    local_date,
    count(is_flight) AS flights,
    count(DISTINCT gate_id) FILTER (is_flight) AS gates_used,
    count(*) FILTER (departure_late_secs > 900) AS late_departures,
    coalesce(sum(usage_in_mins) FILTER (type_of_event = 'GPU'), 0) AS gpu_mins,
    coalesce(sum(usage_in_mins) FILTER (type_of_event = 'PCA'), 0) AS pca_mins
FROM happenings LEFT JOIN gates USING (gate_id)
GROUP BY ALL
