SELECT DISTINCT
    f.*, device_id, event_start_time, event_end_time, type_of_event, usage_in_mins,
    operation_flag, source, destination, type_of_flight
FROM extract_flights AS f
LEFT JOIN local_routes USING (airline_id, take_off_time)
LEFT JOIN may_equipment AS s
    ON s.airline_id = f.airline_id AND s.gate_id = f.gate_id
    AND event_start_time < off_block_time AND event_end_time > on_block_time
