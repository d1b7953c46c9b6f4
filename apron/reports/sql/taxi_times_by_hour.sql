WITH phases AS (
    SELECT
        source AS airport,
        hour(off_block_time)::INT AS hour_of_day,
        date_diff('second', touch_down_time, on_block_time) / 60 AS taxi_in,
        date_diff('second', on_block_time, off_block_time) / 60 AS stand,
        date_diff('second', off_block_time, take_off_time) / 60 AS taxi_out
    FROM (
        SELECT DISTINCT f.*, source
        FROM extract_flights AS f
        JOIN local_routes USING (airline_id, take_off_time)
    )
    WHERE source IS NOT NULL AND turnaround_time BETWEEN 10 AND 600
)
SELECT
    airport,
    hour_of_day,
    count(*) AS flights,
    avg(taxi_in) AS avg_taxi_in_mins,
    avg(stand) AS avg_stand_mins,
    avg(taxi_out) AS avg_taxi_out_mins,
    max(taxi_out) AS max_taxi_out_mins
FROM phases
WHERE taxi_in >= 0 AND stand >= 0 AND taxi_out >= 0
GROUP BY ALL
