-- On the wall clock, summer time runs from 03:00 on the last Sunday of March to 03:00 on the last
-- Sunday of October. That puts the skipped hour in winter and the repeated hour in summer.
WITH converted AS (
    SELECT
        flight_id, airline_id, gate_id,
        COLUMNS('time') + if(
            strftime(
                (COLUMNS('time') - INTERVAL 3 HOUR)::DATE
                    - dayofweek(COLUMNS('time') - INTERVAL 3 HOUR)::INT,
                '%m-%d'
            ) BETWEEN '03-25' AND '10-24',
            INTERVAL 210 MINUTE,
            INTERVAL 270 MINUTE
        )
    FROM parsed_archive
)
SELECT
    *,
    date_diff('second', on_block_time, take_off_time) / 60 AS turnaround_time,
    if(turnaround_time NOT BETWEEN 10 AND 600, 'investigate', 'normal') AS turnaround_flag
FROM converted
