WITH checked AS (
    SELECT
        *,
        EXISTS (
            SELECT * FROM sessions AS s
            WHERE type_of_event = 'GPU' AND usage_in_mins BETWEEN 5 AND 500
                AND s.gate_id = g.gate_id
                AND event_start_time < off_block_time AND event_end_time > on_block_time
        ) AS is_powered
    FROM (SELECT DISTINCT gate_id, on_block_time, off_block_time FROM stays) AS g
    WHERE gate_id IS NOT NULL
),
spells AS (
    SELECT
        *,
        count(*) FILTER (is_powered) OVER in_order AS spell,
        min(on_block_time) FILTER (is_powered)
            OVER (in_order ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_powered
    FROM checked
    WINDOW in_order AS (PARTITION BY gate_id ORDER BY on_block_time, off_block_time)
)
SELECT
    gate_id,
    row_number() OVER (PARTITION BY gate_id ORDER BY spell)::INT AS outage,
    min(on_block_time) AS outage_start,
    max(off_block_time) AS outage_end,
    count(*) AS stays,
    min(next_powered) AS restored_at
FROM spells
WHERE NOT is_powered
GROUP BY gate_id, spell
HAVING count(*) >= 3
