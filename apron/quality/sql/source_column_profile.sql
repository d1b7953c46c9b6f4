WITH cells (table_name, column_name, cell) AS (
    SELECT 'flight_schedule_data', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM flight_schedule_data)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'gpu_dataset', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM gpu_dataset)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'pca_dataset', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM pca_dataset)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'location_reference_data', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM location_reference_data)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    count(cells.column_name) AS row_count,
    count(cells.column_name) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    if(data_type = 'VARCHAR', count(*) FILTER (trim(cell, ' ') = ''), NULL) AS blank_count,
    if(data_type = 'VARCHAR', max(length(cell))::INT, NULL) AS max_length,
    min(if(data_type = 'TIMESTAMP', cell, NULL)::TIMESTAMP) AS earliest,
    max(if(data_type = 'TIMESTAMP', cell, NULL)::TIMESTAMP) AS latest
FROM information_schema.columns
LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN (
    'flight_schedule_data', 'gpu_dataset', 'pca_dataset', 'location_reference_data'
)
GROUP BY table_name, column_name, data_type
