SELECT 'dev_bronze' AS layer, 'flight_schedule_data' AS data_set, count(*) AS row_count
FROM flight_schedule_data
UNION ALL SELECT 'dev_bronze', 'gpu_dataset_may2026', count(*) FROM gpu_dataset
UNION ALL SELECT 'dev_bronze', 'pca_dataset_may2026', count(*) FROM pca_dataset
UNION ALL SELECT 'dev_bronze', 'location_reference_data', count(*) FROM location_reference_data
UNION ALL SELECT 'dev_bronze_bkp', 'gpu_dataset_20260601', count(*) FROM gpu_dataset
UNION ALL SELECT 'dev_bronze_bkp', 'pca_dataset_20260601', count(*) FROM pca_dataset
UNION ALL SELECT 'dev_silver', 'flight_schedule_data', count(*) FROM extract_flights
UNION ALL SELECT 'dev_silver', 'bme_data', count(*) FROM measured_rows
UNION ALL SELECT 'dev_silver', 'location_reference_data', count(*) FROM local_routes
UNION ALL SELECT 'dev_gold', 'comprehensive_analysis', count(*)
FROM (
    SELECT DISTINCT
        f.*, type_of_event, device_id, event_start_time, event_end_time,
        source, destination, type_of_flight
    FROM extract_flights AS f
    LEFT JOIN measured_rows USING (airline_id, gate_id)
    LEFT JOIN local_routes USING (airline_id, take_off_time)
)
