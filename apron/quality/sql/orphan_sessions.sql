SELECT
    s.* EXCLUDE (operation_flag),
    CASE
        WHEN s.gate_id IS NULL THEN 'no_gate'
        WHEN count(f.gate_id) > 0 THEN 'other_airline'
        ELSE 'gate_empty'
    END AS reason
FROM sessions AS s
LEFT JOIN cut_flights AS f
    ON f.gate_id = s.gate_id AND off_block_time > on_block_time
    AND event_start_time < off_block_time AND event_end_time > on_block_time
WHERE operation_flag = 'normal'
GROUP BY
    type_of_event, device_id, s.airline_id, s.gate_id, event_start_time, event_end_time,
    usage_in_mins
HAVING count(*) FILTER (f.airline_id = s.airline_id) = 0
