WITH turnarounds AS (
    SELECT airline_id, take_off_time::DATE AS flight_date, turnaround_secs / 60 AS minutes
    FROM flights
    WHERE turnaround_secs BETWEEN 600 AND 36000
),
looking_back AS (
    SELECT days.*, days.flight_date - t.flight_date AS age, minutes
    FROM (SELECT DISTINCT airline_id, flight_date FROM turnarounds) AS days
    JOIN turnarounds AS t USING (airline_id)
)
SELECT
    airline_id,
    flight_date,
    count(*) FILTER (age = 0) AS flights,
    avg(minutes) FILTER (age = 0) AS avg_turnaround,
    count(*) FILTER (age BETWEEN 0 AND 6) AS flights_7d,
    avg(minutes) FILTER (age BETWEEN 0 AND 6) AS avg_turnaround_7d,
    avg(minutes) FILTER (age BETWEEN 7 AND 13) AS avg_turnaround_prior_7d
FROM looking_back
GROUP BY ALL
