WITH ids (table_name, column_name, raw_value) AS (
    SELECT 'flight_schedule_data', 'airline_id', airline_id FROM flight_schedule_data
    UNION ALL SELECT 'flight_schedule_data', 'gate_id', gate_id FROM flight_schedule_data
    UNION ALL SELECT feed, 'airline_id', airline_id FROM feed_rows
    UNION ALL SELECT feed, 'gate_id', gate_id FROM feed_rows
    UNION ALL
    SELECT 'location_reference_data', 'airline_id', airline_id FROM location_reference_data
),
spellings AS (
    SELECT
        *,
        translate(
            trim(raw_value, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) AS clean_value,
        count(*) AS row_count
    FROM ids
    GROUP BY ALL
)
SELECT
    *,
    clean_value <> '' AND EXISTS (
        SELECT * FROM ids
        WHERE table_name = 'flight_schedule_data'
            AND column_name = s.column_name AND raw_value = s.clean_value
    ) AS repairable
FROM spellings AS s
WHERE raw_value <> clean_value OR clean_value = ''
