WITH visits AS (
    SELECT DISTINCT gate_id, airline_id, touch_down_time, on_block_time, off_block_time
    FROM flights
    WHERE gate_id IS NOT NULL AND touch_down_time IS NOT NULL AND off_block_time > on_block_time
),
ordered AS (
    SELECT
        *,
        row_number() OVER in_order AS place,
        lag(off_block_time) OVER in_order AS vacated,
        coalesce(
            touch_down_time < vacated
                AND on_block_time BETWEEN vacated AND vacated + INTERVAL 10 MINUTE,
            false
        ) AS is_held
    FROM visits
    WINDOW in_order AS (
        PARTITION BY gate_id
        ORDER BY on_block_time, off_block_time, touch_down_time, airline_id NULLS FIRST
    )
),
chained AS (
    SELECT *, count(*) FILTER (NOT is_held) OVER (PARTITION BY gate_id ORDER BY place) AS chain
    FROM ordered
)
SELECT
    gate_id,
    first(on_block_time ORDER BY place) AS chain_start,
    last(off_block_time ORDER BY place) AS chain_end,
    first(airline_id ORDER BY place) AS first_airline_id,
    count(*) - 1 AS held_flights,
    sum(date_diff('second', touch_down_time, vacated)) FILTER (is_held) / 60 AS waiting_mins
FROM chained
GROUP BY gate_id, chain
HAVING held_flights > 0
