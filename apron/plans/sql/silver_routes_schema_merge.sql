SELECT
    airline_id,
    take_off_time + INTERVAL 270 MINUTE AS take_off_time,
    source,
    destination,
    NULL::VARCHAR AS type_of_flight,
    DATE '2026-06-04' AS DataLoadDate,
    published_at + INTERVAL 270 MINUTE AS published_at
FROM location_reference_next
