SELECT DISTINCT
    gate_id,
    a.flight_id AS first_flight_id,
    b.flight_id AS second_flight_id,
    greatest(a.on_block_time, b.on_block_time) AS overlap_start,
    least(a.off_block_time, b.off_block_time) AS overlap_end,
    date_diff('second', overlap_start, overlap_end) / 60 AS overlap_mins
FROM stays AS a
JOIN stays AS b USING (gate_id)
WHERE a.flight_id < b.flight_id AND overlap_start < overlap_end
