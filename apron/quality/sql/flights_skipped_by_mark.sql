WITH offered AS (
    SELECT * EXCLUDE (received_at, remarks) FROM flight_schedule_updates
),
outcomes AS (
    SELECT
        airline_id,
        flight_id,
        CASE
            WHEN (SELECT count(estimated_time_of_departure) FROM flight_schedule_data) = 0
                OR estimated_time_of_departure::DATE
                    > (SELECT max(estimated_time_of_departure)::DATE FROM flight_schedule_data)
                THEN 'loaded'
            WHEN EXISTS (
                SELECT * FROM flight_schedule_data AS stored_row
                WHERE stored_row IS NOT DISTINCT FROM offered
            ) THEN 'already_stored'
            WHEN estimated_time_of_departure IS NULL THEN 'no_departure'
            WHEN flight_id IN (SELECT flight_id FROM flight_schedule_data) THEN 'lost_correction'
            ELSE 'lost_flight'
        END AS outcome
    FROM offered
)
SELECT airline_id, outcome, count(*) AS row_count, count(DISTINCT flight_id) AS flights
FROM outcomes
GROUP BY ALL
