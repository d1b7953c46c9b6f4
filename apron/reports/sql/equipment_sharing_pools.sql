WITH RECURSIVE placements AS (
    SELECT DISTINCT feed || device_id AS unit, gate_id
    FROM feed_rows
    WHERE device_id <> '' AND gate_id <> ''
),
reachable AS (
    SELECT gate_id, gate_id AS other_gate FROM placements
    UNION
    SELECT reachable.gate_id, there.gate_id
    FROM reachable
    JOIN placements AS here ON here.gate_id = other_gate
    JOIN placements AS there USING (unit)
)
SELECT
    reachable.gate_id,
    min(other_gate) AS pool_id,
    count(DISTINCT other_gate) AS pool_gates,
    count(DISTINCT unit) AS pool_devices
FROM reachable
JOIN placements ON placements.gate_id = other_gate
GROUP BY ALL
