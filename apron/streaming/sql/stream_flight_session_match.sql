SELECT DISTINCT
    flight_id, airline_id, gate_id, on_block_time,
    type_of_event, device_id, event_start_time, event_end_time, usage_in_mins
FROM flights
JOIN sessions USING (airline_id, gate_id)
WHERE event_start_time BETWEEN on_block_time AND on_block_time + INTERVAL 600 MINUTE
    AND event_start_time < off_block_time
