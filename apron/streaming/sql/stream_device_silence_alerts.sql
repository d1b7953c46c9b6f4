WITH silences AS (
    SELECT
        type_of_event,
        device_id,
        received_at AS silent_from,
        lead(received_at) OVER (PARTITION BY type_of_event, device_id ORDER BY received_at)
            AS resumed_at,
        date_diff('second', received_at, coalesce(resumed_at, max(received_at) OVER ())) / 3600
            AS silent_hours
    FROM cut_rows
)
SELECT * FROM silences WHERE device_id IS NOT NULL AND silent_hours > 48
