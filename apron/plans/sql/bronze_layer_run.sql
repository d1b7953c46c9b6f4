WITH loads (layer, data_set, source_rows, column_count, on_rerun) AS (
    SELECT 'dev_bronze', 'flight_schedule_data', count(*), 10,
        if(count(estimated_time_of_departure) = 0, 'append', 'skip')
    FROM flight_schedule_data
    UNION ALL
    SELECT 'dev_bronze', 'gpu_dataset_may2026', count(*), 8, 'append' FROM gpu_dataset
    UNION ALL
    SELECT 'dev_bronze', 'pca_dataset_may2026', count(*), 8, 'append' FROM pca_dataset
    UNION ALL
    SELECT 'dev_bronze_bkp', 'gpu_dataset_20260601', count(*), 8, 'replace' FROM gpu_dataset
    UNION ALL
    SELECT 'dev_bronze_bkp', 'pca_dataset_20260601', count(*), 8, 'replace' FROM pca_dataset
    UNION ALL
    SELECT 'dev_bronze', 'location_reference_data', count(*), 6, 'replace'
    FROM location_reference_data
)
SELECT 1 AS run_number, layer, data_set, source_rows AS rows_written, source_rows AS rows_stored,
    column_count
FROM loads
UNION ALL
SELECT 2, layer, data_set, if(on_rerun = 'skip', 0, source_rows),
    if(on_rerun = 'append', 2, 1) * source_rows, column_count
FROM loads
