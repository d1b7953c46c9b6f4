WITH candidates AS (
    SELECT
        type_of_event, device_id, s.gate_id, event_start_time, event_end_time, f.airline_id,
        CASE WHEN f.airline_id IS NOT NULL THEN date_diff(
            'second',
            greatest(event_start_time, on_block_time),
            least(event_end_time, off_block_time)
        ) / 60 END AS overlap
    FROM sessions AS s
    LEFT JOIN cut_flights AS f
        ON f.gate_id = s.gate_id AND f.airline_id IS NOT NULL
        AND on_block_time < off_block_time AND event_start_time < event_end_time
        AND event_start_time < off_block_time AND on_block_time < event_end_time
    WHERE s.airline_id IS NULL
)
SELECT
    * EXCLUDE (airline_id, overlap),
    first(airline_id ORDER BY overlap DESC, airline_id) AS recovered_airline_id,
    max(overlap) AS overlap_mins,
    count(DISTINCT airline_id) AS candidate_airlines
FROM candidates
GROUP BY ALL
