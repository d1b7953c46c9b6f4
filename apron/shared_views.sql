-- The views that the SQL definitions of the queries have in common.
WITH feed_rows AS (
    SELECT 'gpu_dataset' AS feed, 'GPU' AS type_of_event, * FROM gpu_dataset
    UNION ALL BY NAME
    SELECT 'pca_dataset' AS feed, 'PCA' AS type_of_event, * FROM pca_dataset
),

-- The silver tables, and gold for May 2026.
measured_rows AS (
    SELECT
        device_id, airline_id, gate_id,
        event_start_time + INTERVAL 270 MINUTE AS event_start_time,
        event_end_time + INTERVAL 270 MINUTE AS event_end_time,
        received_at, remarks,
        CAST(received_at AS DATE) + 1 AS DataLoadDate,
        type_of_event,
        date_diff('second', event_start_time, event_end_time) / 60 AS usage_in_mins,
        CASE
            WHEN airline_id IS NULL THEN 'discarded'
            WHEN usage_in_mins BETWEEN 5 AND 500 THEN 'normal'
            ELSE 'abnormal'
        END AS operation_flag
    FROM feed_rows
),
may_equipment AS (
    SELECT * FROM measured_rows WHERE strftime(received_at, '%Y-%m') = '2026-05'
),
delivered_flights AS (
    SELECT *, DATE '2026-06-01' AS DataLoadDate FROM flight_schedule_data
    UNION ALL BY NAME
    SELECT *, DATE '2026-06-04' AS DataLoadDate FROM flight_schedule_updates
),
measured_flights AS (
    SELECT
        flight_id, airline_id, gate_id,
        COLUMNS('time') + INTERVAL 270 MINUTE,
        DataLoadDate,
        date_diff('second', on_block_time, take_off_time) / 60 AS turnaround_time,
        CASE WHEN touch_down_time > estimated_time_of_arrival THEN 0
            ELSE date_diff('second', touch_down_time, estimated_time_of_arrival) / 60
        END AS delay_in_arrival,
        CASE WHEN take_off_time > estimated_time_of_departure THEN 0
            ELSE date_diff('second', take_off_time, estimated_time_of_departure) / 60
        END AS delay_in_departure,
        if(turnaround_time NOT BETWEEN 10 AND 600, 'investigate', 'normal') AS turnaround_flag,
        received_at, remarks
    FROM delivered_flights
),
extract_flights AS (
    SELECT * EXCLUDE (received_at, remarks)
    FROM measured_flights
    WHERE DataLoadDate = DATE '2026-06-01'
),
local_routes AS (
    SELECT * REPLACE (take_off_time + INTERVAL 270 MINUTE AS take_off_time)
    FROM location_reference_data
),
gold AS (
    SELECT DISTINCT
        f.*, device_id, event_start_time, event_end_time, type_of_event, usage_in_mins,
        operation_flag, source, destination, type_of_flight
    FROM extract_flights AS f
    LEFT JOIN may_equipment USING (airline_id, gate_id)
    LEFT JOIN local_routes USING (airline_id, take_off_time)
),

-- Sessions and flights as the reports count them: in local time, cut to whole seconds.
cut_rows AS (
    SELECT
        type_of_event, device_id, airline_id, gate_id,
        date_trunc('second', event_start_time) AS event_start_time,
        date_trunc('second', event_end_time) AS event_end_time,
        date_trunc('second', received_at) + INTERVAL 270 MINUTE AS received_at,
        usage_in_mins, operation_flag
    FROM measured_rows
),
sessions AS (
    SELECT DISTINCT * EXCLUDE (received_at) FROM cut_rows
),
cut_flights AS (
    SELECT DISTINCT
        flight_id, airline_id, gate_id,
        date_trunc('second', COLUMNS('time')) + INTERVAL 270 MINUTE,
        date_diff('second', on_block_time, take_off_time) AS turnaround_secs,
        date_diff('second', estimated_time_of_arrival, touch_down_time) AS arrival_late_secs,
        date_diff('second', estimated_time_of_departure, take_off_time) AS departure_late_secs,
        DataLoadDate
    FROM delivered_flights
),
flights AS (
    SELECT * FROM cut_flights WHERE DataLoadDate = DATE '2026-06-01'
),
stays AS (
    SELECT DISTINCT flight_id, airline_id, gate_id, on_block_time, off_block_time
    FROM flights
    WHERE off_block_time > on_block_time
),
legs AS (
    SELECT DISTINCT airline_id, take_off_time, source, destination
    FROM location_reference_data
    WHERE source <> '' AND destination <> '' AND source <> destination
),

-- The archive with its readable times parsed, still on the source clock.
parsed_archive AS (
    SELECT
        flight_id, airline_id, gate_id,
        CASE WHEN regexp_full_match(
            trim(COLUMNS('time'), ' '),
            '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?'
        ) AND trim(COLUMNS('time'), ' ') >= '0001'
        THEN try_cast(trim(COLUMNS('time'), ' ') AS TIMESTAMP) END,
        original
    FROM flight_schedule_archive AS original
)
