WITH both_sides AS (
    SELECT airline_id, take_off_time, source, destination, 'old' AS side
    FROM location_reference_data
    UNION
    SELECT airline_id, take_off_time, source, destination, 'new' FROM location_reference_next
)
SELECT
    *,
    CASE
        WHEN count(DISTINCT side) OVER (PARTITION BY airline_id, take_off_time) = 2 THEN 'rerouted'
        WHEN side = 'old' THEN 'removed'
        ELSE 'added'
    END AS change
FROM both_sides
QUALIFY count(*) OVER (PARTITION BY airline_id, take_off_time, source, destination) = 1
