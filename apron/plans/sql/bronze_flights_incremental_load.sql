WITH after_first AS (
    SELECT * FROM delivered_flights WHERE DataLoadDate = DATE '2026-06-01'
),
after_second AS (
    SELECT * FROM after_first
    UNION ALL BY NAME
    SELECT u.*, DATE '2026-06-02' AS DataLoadDate
    FROM flight_schedule_updates AS u
    JOIN (SELECT max(estimated_time_of_departure)::DATE AS mark FROM after_first)
        ON mark IS NULL OR estimated_time_of_departure::DATE > mark
    WHERE received_at < '2026-06-02'
),
after_third AS (
    SELECT * FROM after_second
    UNION ALL BY NAME
    SELECT u.*, DATE '2026-06-03' AS DataLoadDate
    FROM flight_schedule_updates AS u
    JOIN (SELECT max(estimated_time_of_departure)::DATE AS mark FROM after_second)
        ON mark IS NULL OR estimated_time_of_departure::DATE > mark
    WHERE received_at < '2026-06-03'
)
SELECT * FROM after_third
UNION ALL BY NAME
SELECT u.*, DATE '2026-06-04' AS DataLoadDate
FROM flight_schedule_updates AS u
JOIN (SELECT max(estimated_time_of_departure)::DATE AS mark FROM after_third)
    ON mark IS NULL OR estimated_time_of_departure::DATE > mark
