SELECT * REPLACE (
    nullif(airline_id, '') AS airline_id,
    nullif(gate_id, '') AS gate_id,
    nullif(device_id, '') AS device_id,
    nullif(source, '') AS source,
    nullif(destination, '') AS destination,
    nullif(type_of_flight, '') AS type_of_flight
)
FROM gold
