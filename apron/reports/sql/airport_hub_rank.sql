WITH RECURSIVE airports AS (
    SELECT
        airport,
        count(*) FILTER (airport = source) AS departures,
        count(*) FILTER (airport = destination) AS arrivals,
        count(*) OVER () AS n
    FROM (SELECT *, unnest([source, destination]) AS airport FROM legs)
    GROUP BY airport
),
shares AS (
    SELECT source, destination, 1 / departures AS share
    FROM legs JOIN airports ON airport = source
    UNION ALL
    SELECT airport, unnest((SELECT list(airport) FROM airports)), 1 / n
    FROM airports WHERE departures = 0
    UNION ALL
    SELECT airport, airport, 0 FROM airports
),
scores AS (
    SELECT 0 AS step, airport, n, 1 / n AS score FROM airports
    UNION ALL
    SELECT step + 1, destination, n, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN shares ON source = airport
    WHERE step < 20
    GROUP BY step, destination, n
)
SELECT airport, departures, arrivals, score AS hub_score
FROM airports JOIN scores USING (airport)
WHERE step = 20
