SELECT
    type_of_event, device_id, airline_id, gate_id, event_start_time, event_end_time,
    coalesce(lower(strftime(event_start_time, '%B%Y')), 'unknown') AS event_month,
    lower(strftime(min(received_at), '%B%Y')) AS load_month,
    min(received_at) AS first_received_at,
    count(*) AS copies
FROM measured_rows
GROUP BY ALL
