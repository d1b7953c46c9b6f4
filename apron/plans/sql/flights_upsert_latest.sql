SELECT * EXCLUDE (DataLoadDate)
FROM delivered_flights
WHERE flight_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY flight_id
    ORDER BY
        received_at DESC, airline_id DESC, gate_id DESC, estimated_time_of_arrival DESC,
        estimated_time_of_departure DESC, touch_down_time DESC, take_off_time DESC,
        on_block_time DESC, off_block_time DESC, remarks DESC
) = 1
