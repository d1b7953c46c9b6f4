SELECT
    'bme_data' AS table_name,
    count(*) AS row_count,
    11 AS column_count,
    'device_id, airline_id, gate_id, event_start_time, event_end_time, received_at, remarks, '
        || 'DataLoadDate, type_of_event, usage_in_mins, operation_flag' AS column_names,
    count(*) FILTER (operation_flag <> 'normal') AS flagged_rows
FROM measured_rows
UNION ALL
SELECT
    'flight_schedule_data', count(*), 14,
    'flight_id, airline_id, gate_id, estimated_time_of_arrival, estimated_time_of_departure, '
        || 'touch_down_time, take_off_time, on_block_time, off_block_time, DataLoadDate, '
        || 'turnaround_time, delay_in_arrival, delay_in_departure, turnaround_flag',
    count(*) FILTER (turnaround_flag <> 'normal')
FROM extract_flights
UNION ALL
SELECT
    'location_reference_data', count(*), 6,
    'airline_id, take_off_time, source, destination, type_of_flight, DataLoadDate', 0
FROM local_routes
