SELECT 'flight_schedule_data' AS stage, count(*) AS row_count FROM extract_flights
UNION ALL
SELECT 'bme_data', count(*) FROM may_equipment
UNION ALL
SELECT 'location_reference_data', count(*) FROM local_routes
UNION ALL
SELECT 'after_equipment_join', count(*)
FROM extract_flights LEFT JOIN may_equipment USING (airline_id, gate_id)
UNION ALL
SELECT 'comprehensive_analysis', count(*) FROM gold
UNION ALL
SELECT 'csv_export', count(*) FROM gold
