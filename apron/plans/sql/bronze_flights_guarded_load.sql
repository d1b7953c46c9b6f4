-- A skipped row is never later than the mark, so a run's mark is the latest plausible departure
-- that any earlier run was offered.
WITH offers AS (
    SELECT * FROM delivered_flights
    UNION ALL BY NAME
    SELECT *
    FROM flight_schedule_updates
    JOIN (VALUES (DATE '2026-06-02'), (DATE '2026-06-03')) AS runs (DataLoadDate)
        ON received_at < DataLoadDate
),
marked AS (
    SELECT
        *,
        max(estimated_time_of_departure::DATE) OVER (
            ORDER BY DataLoadDate RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) AS mark
    FROM offers
    WHERE (estimated_time_of_departure::DATE > DataLoadDate + 365) IS NOT TRUE
)
SELECT * EXCLUDE (mark) FROM marked WHERE mark IS NULL OR estimated_time_of_departure::DATE > mark
