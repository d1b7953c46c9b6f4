SELECT feed, load_month, feed_rows.* EXCLUDE (feed, type_of_event), run_date::DATE AS DataLoadDate
FROM feed_rows
JOIN (
    VALUES
        ('2026-05-01', 'april2026'),
        ('2026-05-31', 'may2026'),
        ('2026-06-01', 'may2026'),
        ('2026-06-01', 'may2026'),
        ('2026-06-04', 'june2026')
) AS runs (run_date, load_month) ON run_date = CASE
    WHEN received_at < '2026-05-01' THEN '2026-05-01'
    WHEN received_at < '2026-05-31' THEN '2026-05-31'
    WHEN received_at < '2026-06-01' THEN '2026-06-01'
    ELSE '2026-06-04'
END
