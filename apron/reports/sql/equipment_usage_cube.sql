SELECT
    grouping(type_of_event, operation_flag, airline_id)::INT AS level,
    type_of_event,
    operation_flag,
    airline_id,
    count(*) AS sessions,
    count(DISTINCT type_of_event || device_id) AS devices,
    coalesce(sum(date_diff('second', event_start_time, event_end_time)), 0) / 60 AS usage_mins
FROM sessions
GROUP BY CUBE (type_of_event, operation_flag, airline_id)
HAVING count(*) > 0
