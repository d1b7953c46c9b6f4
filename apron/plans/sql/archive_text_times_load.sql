WITH checked AS (
    SELECT
        * EXCLUDE (original),
        nullif(concat_ws(
            ',',
            if(estimated_time_of_arrival IS NULL
                AND trim(original.estimated_time_of_arrival, ' ') <> '',
                'estimated_time_of_arrival', NULL),
            if(estimated_time_of_departure IS NULL
                AND trim(original.estimated_time_of_departure, ' ') <> '',
                'estimated_time_of_departure', NULL),
            if(touch_down_time IS NULL AND trim(original.touch_down_time, ' ') <> '',
                'touch_down_time', NULL),
            if(take_off_time IS NULL AND trim(original.take_off_time, ' ') <> '',
                'take_off_time', NULL),
            if(on_block_time IS NULL AND trim(original.on_block_time, ' ') <> '',
                'on_block_time', NULL),
            if(off_block_time IS NULL AND trim(original.off_block_time, ' ') <> '',
                'off_block_time', NULL)
        ), '') AS bad_columns
    FROM parsed_archive
)
SELECT
    flight_id, airline_id, gate_id,
    COLUMNS('time') + INTERVAL 270 MINUTE,
    if(bad_columns IS NULL, 'loaded', 'quarantined') AS status,
    bad_columns
FROM checked
