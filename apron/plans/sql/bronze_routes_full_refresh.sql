SELECT *, DATE '2026-06-04' AS DataLoadDate FROM location_reference_next
