WITH marked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY
                flight_id, airline_id, gate_id, estimated_time_of_arrival,
                estimated_time_of_departure, touch_down_time, take_off_time, on_block_time,
                off_block_time
        ) = 1 AS counts_flight,
        type_of_event IS NOT NULL AND row_number() OVER (
            PARTITION BY
                airline_id, type_of_event, device_id, gate_id, event_start_time, event_end_time
        ) = 1 AS counts_session
    FROM gold
)
SELECT
    airline_id,
    count(*) AS gold_rows,
    count(*) FILTER (counts_flight) AS flights,
    count(*) FILTER (counts_flight AND turnaround_flag = 'investigate') AS investigate_flights,
    avg(turnaround_time) FILTER (counts_flight) AS avg_turnaround_time,
    avg(delay_in_arrival) FILTER (counts_flight) AS avg_delay_in_arrival,
    avg(delay_in_departure) FILTER (counts_flight) AS avg_delay_in_departure,
    count(*) FILTER (counts_session) AS sessions,
    sum(if(counts_session AND operation_flag = 'normal', usage_in_mins, 0)) AS normal_usage_mins,
    count(DISTINCT destination) AS destinations
FROM marked
GROUP BY ALL
