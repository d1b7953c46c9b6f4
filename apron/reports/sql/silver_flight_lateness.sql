SELECT
    flight_id, airline_id, gate_id,
    estimated_time_of_departure::DATE AS departure_date,
    CASE WHEN touch_down_time < estimated_time_of_arrival THEN 0
        ELSE date_diff('second', estimated_time_of_arrival, touch_down_time) / 60
    END AS arrival_lateness,
    CASE WHEN take_off_time < estimated_time_of_departure THEN 0
        ELSE date_diff('second', estimated_time_of_departure, take_off_time) / 60
    END AS departure_lateness,
    departure_lateness - arrival_lateness AS lateness_added
FROM extract_flights
