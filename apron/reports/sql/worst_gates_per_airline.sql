WITH gates AS (
    SELECT airline_id, gate_id, count(*) AS flights, sum(greatest(departure_late_secs, 0)) AS late
    FROM flights
    WHERE airline_id IS NOT NULL AND gate_id IS NOT NULL AND departure_late_secs IS NOT NULL
    GROUP BY ALL
)
SELECT
    airline_id,
    row_number() OVER (PARTITION BY airline_id ORDER BY late DESC, gate_id)::INT AS gate_rank,
    gate_id,
    flights,
    late / 60 AS late_mins,
    late / sum(late) OVER (PARTITION BY airline_id) AS share_of_airline
FROM gates
WHERE late > 0
QUALIFY gate_rank <= 3
