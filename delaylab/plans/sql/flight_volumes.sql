WITH typed AS ($converted_year)
SELECT record_id, flight_date, daily_flight_volume FROM ($derived)
