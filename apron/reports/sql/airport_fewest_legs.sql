WITH RECURSIVE busiest AS (
    SELECT source AS origin FROM legs GROUP BY source ORDER BY count(*) DESC, source LIMIT 1
),
reached (airport, hops, previous_airport) USING KEY (airport) AS (
    SELECT origin, 0, NULL::VARCHAR FROM busiest
    UNION ALL
    SELECT destination, min(hops) + 1, min(source)
    FROM reached JOIN legs ON source = airport
    WHERE destination NOT IN (SELECT airport FROM recurring.reached)
    GROUP BY destination
)
SELECT airport, (SELECT origin FROM busiest) AS origin, hops AS legs, previous_airport
FROM (SELECT source AS airport FROM legs UNION SELECT destination FROM legs)
LEFT JOIN reached USING (airport)
