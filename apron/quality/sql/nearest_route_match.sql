WITH departures AS (
    SELECT DISTINCT airline_id, take_off_time
    FROM extract_flights
    WHERE airline_id IS NOT NULL AND take_off_time IS NOT NULL
)
SELECT d.*, r.take_off_time AS route_take_off_time, source, destination, type_of_flight
FROM (SELECT * FROM departures ANTI JOIN local_routes USING (airline_id, take_off_time)) AS d
LEFT JOIN (SELECT * FROM local_routes ANTI JOIN departures USING (airline_id, take_off_time)) AS r
    ON r.airline_id = d.airline_id
    AND abs(epoch_us(r.take_off_time) - epoch_us(d.take_off_time)) <= 60000000
QUALIFY row_number() OVER (
    PARTITION BY d.airline_id, d.take_off_time
    ORDER BY
        abs(epoch_us(r.take_off_time) - epoch_us(d.take_off_time)),
        r.take_off_time, source, destination, type_of_flight
) = 1
