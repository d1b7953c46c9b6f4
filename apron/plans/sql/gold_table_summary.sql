SELECT
    'comprehensive_analysis' AS table_name,
    count(*) AS row_count,
    23 AS column_count,
    'flight_id, airline_id, gate_id, estimated_time_of_arrival, estimated_time_of_departure, '
        || 'touch_down_time, take_off_time, on_block_time, off_block_time, DataLoadDate, '
        || 'turnaround_time, delay_in_arrival, delay_in_departure, turnaround_flag, device_id, '
        || 'event_start_time, event_end_time, type_of_event, usage_in_mins, operation_flag, '
        || 'source, destination, type_of_flight' AS column_names
FROM gold
