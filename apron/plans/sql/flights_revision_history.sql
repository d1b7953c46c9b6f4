WITH observations AS (
    SELECT
        flight_id,
        struct_pack(
            airline_id, gate_id, estimated_time_of_arrival, estimated_time_of_departure,
            touch_down_time, take_off_time, on_block_time, off_block_time
        ) AS state,
        received_at
    FROM delivered_flights
    WHERE flight_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY flight_id, received_at
        ORDER BY
            airline_id DESC, gate_id DESC, estimated_time_of_arrival DESC,
            estimated_time_of_departure DESC, touch_down_time DESC, take_off_time DESC,
            on_block_time DESC, off_block_time DESC
    ) = 1
),
changes AS (
    SELECT * FROM observations
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY flight_id ORDER BY received_at NULLS FIRST)
)
SELECT
    flight_id,
    state.*,
    (row_number() OVER in_order)::INT AS version,
    received_at AS valid_from,
    lead(received_at) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY flight_id ORDER BY received_at NULLS FIRST)
