SELECT max(estimated_time_of_departure)::DATE AS max_date FROM flight_schedule_data
