WITH flight_counts AS (
    SELECT airline_id, gate_id, count(DISTINCT f) AS flights
    FROM flight_schedule_data AS f
    WHERE airline_id IS NOT NULL AND gate_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    airline_id,
    gate_id,
    flights,
    count(type_of_event) AS sessions,
    flights * count(*) AS joined_rows,
    coalesce(sum(usage_in_mins), 0) AS usage_mins,
    coalesce(sum(usage_in_mins), 0) * flights AS joined_usage_mins
FROM flight_counts
LEFT JOIN (
    SELECT DISTINCT * EXCLUDE (received_at, remarks, DataLoadDate) FROM may_equipment
) USING (airline_id, gate_id)
GROUP BY airline_id, gate_id, flights
