WITH pairs AS (
    SELECT *, if(turnaround_flag = 'normal', turnaround_time, NULL) AS minutes
    FROM (SELECT DISTINCT * FROM extract_flights)
    JOIN (SELECT DISTINCT * FROM local_routes) USING (airline_id, take_off_time)
)
SELECT
    source, destination, type_of_flight,
    count(*) AS flights,
    count(DISTINCT airline_id) AS airlines,
    count(*) FILTER (turnaround_flag = 'investigate') AS investigate_flights,
    list(minutes ORDER BY minutes)[(count(minutes) + 1) // 2] AS median_turnaround,
    list(minutes ORDER BY minutes)[(count(minutes) * 9 + 9) // 10] AS p90_turnaround,
    count(*) FILTER (date_diff('second', estimated_time_of_departure, take_off_time) > 900)
        AS late_departures
FROM pairs
GROUP BY source, destination, type_of_flight
