SELECT
    flight_id, airline_id, gate_id, on_block_time, take_off_time, turnaround_time,
    if(turnaround_time < 10, 'too_short', 'too_long') AS reason,
    min(destination) AS destination
FROM extract_flights
LEFT JOIN local_routes USING (airline_id, take_off_time)
WHERE turnaround_flag = 'investigate'
GROUP BY ALL
