SELECT
    type_of_event, device_id, own.airline_id, own.gate_id,
    own.event_start_time, own.event_end_time,
    count(*) AS open_sessions,
    date_diff(
        'second', own.event_start_time, least(own.event_end_time, max(other.event_end_time))
    ) / 60 AS overlap_mins,
    coalesce(bool_or(other.gate_id <> own.gate_id), false) AS other_gate
FROM sessions AS own
JOIN sessions AS other USING (type_of_event, device_id)
WHERE own IS DISTINCT FROM other
    AND own.event_end_time > own.event_start_time
    AND other.event_start_time <= own.event_start_time
    AND other.event_end_time > own.event_start_time
GROUP BY
    type_of_event, device_id, own.airline_id, own.gate_id, own.event_start_time, own.event_end_time
