SELECT
    date_trunc('hour', event_start_time) AS hour_start,
    type_of_event,
    airline_id,
    count(*) FILTER (operation_flag = 'normal') AS normal_rows,
    sum(if(operation_flag = 'normal', usage_in_mins, 0)) AS normal_mins,
    count(*) FILTER (operation_flag = 'abnormal') AS abnormal_rows
FROM cut_rows
WHERE airline_id IS NOT NULL
    AND received_at BETWEEN event_start_time AND event_start_time + INTERVAL 24 HOUR
GROUP BY ALL
