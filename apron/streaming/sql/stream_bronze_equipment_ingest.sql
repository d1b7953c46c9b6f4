SELECT
    feed,
    lower(strftime(received_at, '%B%Y')) AS load_month,
    * EXCLUDE (feed, type_of_event),
    received_at::DATE + 1 AS DataLoadDate
FROM feed_rows
