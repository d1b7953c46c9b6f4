WITH counted AS (
    SELECT
        *,
        count(*) FILTER (operation_flag = 'normal')
            OVER (unit ORDER BY event_start_time) AS normal_so_far,
        count(*) FILTER (operation_flag = 'normal') OVER unit AS normal_in_all
    FROM sessions
    WHERE device_id IS NOT NULL AND airline_id IS NOT NULL AND event_start_time IS NOT NULL
    WINDOW unit AS (PARTITION BY type_of_event, device_id)
)
SELECT
    type_of_event,
    device_id,
    min(event_start_time) AS streak_start,
    max(event_start_time) AS last_start,
    count(*) AS sessions,
    normal_so_far = normal_in_all AS ongoing
FROM counted
WHERE operation_flag = 'abnormal'
GROUP BY type_of_event, device_id, normal_so_far, normal_in_all
HAVING count(*) >= 3
