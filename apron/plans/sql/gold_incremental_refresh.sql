WITH old_gold AS (
    SELECT DISTINCT
        f.*, device_id, event_start_time, event_end_time, type_of_event, usage_in_mins,
        operation_flag, source, destination, type_of_flight
    FROM extract_flights AS f
    LEFT JOIN (
        SELECT * FROM may_equipment WHERE received_at < '2026-05-31'
    ) USING (airline_id, gate_id)
    LEFT JOIN local_routes USING (airline_id, take_off_time)
)
SELECT 'insert' AS change, * FROM (SELECT * FROM gold EXCEPT SELECT * FROM old_gold)
UNION ALL
SELECT 'delete', * FROM (SELECT * FROM old_gold EXCEPT SELECT * FROM gold)
