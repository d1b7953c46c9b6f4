SELECT
    airline_id,
    estimated_time_of_departure::DATE AS flight_date,
    count(*) AS flights,
    count(arrival_late_secs) AS arrivals,
    count(departure_late_secs) AS departures,
    avg((arrival_late_secs <= 900)::INT) AS on_time_arrival_share,
    avg((departure_late_secs <= 900)::INT) AS on_time_departure_share,
    avg(if(departure_late_secs < 0, 0, departure_late_secs)) / 60 AS avg_departure_lateness
FROM flights
WHERE airline_id IS NOT NULL AND estimated_time_of_departure IS NOT NULL
GROUP BY ALL
