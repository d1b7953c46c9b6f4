WITH billed AS (
    SELECT *, if(operation_flag = 'normal', type_of_event, 'abnormal') AS item
    FROM sessions
    WHERE airline_id IS NOT NULL AND event_start_time IS NOT NULL
)
SELECT
    airline_id,
    date_trunc('month', event_start_time)::DATE AS usage_month,
    count(*) FILTER (item = 'GPU') AS gpu_sessions,
    sum(if(item = 'GPU', usage_in_mins, 0)) AS gpu_mins,
    count(*) FILTER (item = 'PCA') AS pca_sessions,
    sum(if(item = 'PCA', usage_in_mins, 0)) AS pca_mins,
    count(*) FILTER (item = 'abnormal') AS abnormal_sessions
FROM billed
GROUP BY ALL
