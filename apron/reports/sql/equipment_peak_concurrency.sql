WITH hours AS (
    SELECT
        *,
        unnest(range(date_trunc('hour', event_start_time), event_end_time, INTERVAL 1 HOUR))
            AS hour_start
    FROM sessions
    WHERE operation_flag = 'normal'
),
pieces AS (
    SELECT
        type_of_event,
        hour_start,
        greatest(event_start_time, hour_start) AS since,
        least(event_end_time, hour_start + INTERVAL 1 HOUR) AS until
    FROM hours
),
instants AS (
    SELECT
        type_of_event,
        hour_start,
        instant,
        count(*) FILTER (since <= instant AND instant < until) AS running,
        sum(date_diff('second', since, until)) / 60 AS running_mins
    FROM (SELECT DISTINCT type_of_event, hour_start, since AS instant FROM pieces)
    JOIN pieces USING (type_of_event, hour_start)
    GROUP BY ALL
)
SELECT type_of_event, hour_start, running AS peak_sessions, instant AS peak_time, running_mins
FROM instants
QUALIFY row_number() OVER (
    PARTITION BY type_of_event, hour_start ORDER BY running DESC, instant
) = 1
