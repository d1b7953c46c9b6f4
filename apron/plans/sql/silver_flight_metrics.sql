SELECT * FROM extract_flights
