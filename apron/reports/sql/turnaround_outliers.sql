WITH quartiles AS (
    SELECT
        airline_id,
        list(turnaround_secs ORDER BY turnaround_secs)[(count(*) + 3) // 4] AS q1,
        list(turnaround_secs ORDER BY turnaround_secs)[(count(*) * 3 + 3) // 4] AS q3
    FROM flights
    WHERE turnaround_secs IS NOT NULL
    GROUP BY airline_id
)
SELECT
    flight_id, airline_id, gate_id, on_block_time,
    turnaround_secs / 60 AS turnaround_time,
    q1 / 60 AS q1_mins,
    q3 / 60 AS q3_mins,
    if(turnaround_secs < q1, 'short', 'long') AS side,
    if(turnaround_secs BETWEEN 600 AND 36000, 'normal', 'investigate') AS turnaround_flag
FROM flights
JOIN quartiles USING (airline_id)
WHERE turnaround_secs NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
