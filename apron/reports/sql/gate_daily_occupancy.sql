WITH days AS (
    SELECT *, unnest(range(on_block_time::DATE::TIMESTAMP, off_block_time, INTERVAL 1 DAY)) AS day
    FROM stays
    WHERE gate_id IS NOT NULL AND off_block_time <= on_block_time + INTERVAL 24 HOUR
),
pieces AS (
    SELECT
        gate_id,
        day,
        greatest(on_block_time, day) AS since,
        least(off_block_time, day + INTERVAL 1 DAY) AS until
    FROM days
),
borders AS (
    SELECT gate_id, day, unnest([day, since, until, day + INTERVAL 1 DAY]) AS border,
        unnest([0, 1, -1, 0]) AS change
    FROM pieces
),
stretches AS (
    SELECT
        *,
        sum(change) OVER in_order AS aircraft,
        date_diff('second', border, lead(border) OVER in_order) / 60 AS minutes
    FROM borders
    WINDOW in_order AS (PARTITION BY gate_id, day ORDER BY border)
)
SELECT
    gate_id,
    day::DATE AS gate_date,
    count(*) FILTER (change = 1) AS stays,
    sum(minutes) FILTER (aircraft > 0) AS occupied_mins,
    max(if(aircraft = 0, minutes, 0)) AS longest_free_mins
FROM stretches
GROUP BY ALL
