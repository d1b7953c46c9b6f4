SELECT DISTINCT
    type_of_event, device_id, airline_id, gate_id, event_start_time, event_end_time,
    usage_in_mins, operation_flag
FROM measured_rows
