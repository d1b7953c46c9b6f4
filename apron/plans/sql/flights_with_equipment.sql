SELECT f.*, s.* EXCLUDE (airline_id, gate_id)
FROM extract_flights AS f
LEFT JOIN (
    SELECT DISTINCT * EXCLUDE (received_at, remarks, DataLoadDate) FROM may_equipment
) AS s USING (airline_id, gate_id)
