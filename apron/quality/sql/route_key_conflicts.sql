SELECT
    airline_id,
    take_off_time,
    count(*) AS row_count,
    count(DISTINCT (source, destination, type_of_flight)) AS variants,
    count(DISTINCT destination) AS destinations,
    (
        SELECT count(DISTINCT f) FROM extract_flights AS f
        WHERE f.airline_id = r.airline_id AND f.take_off_time = r.take_off_time
    ) AS flights
FROM local_routes AS r
WHERE airline_id IS NOT NULL AND take_off_time IS NOT NULL
GROUP BY airline_id, take_off_time
HAVING variants > 1
