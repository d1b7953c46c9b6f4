SELECT f.*, source, destination, type_of_flight
FROM extract_flights AS f
LEFT JOIN (SELECT DISTINCT * FROM local_routes) USING (airline_id, take_off_time)
