SELECT feed, '20260531' AS snapshot_label, * EXCLUDE (feed, type_of_event),
    DATE '2026-05-31' AS DataLoadDate
FROM feed_rows
WHERE received_at < '2026-05-31'
UNION ALL
SELECT feed, '20260601', * EXCLUDE (feed, type_of_event), DATE '2026-06-01'
FROM feed_rows
