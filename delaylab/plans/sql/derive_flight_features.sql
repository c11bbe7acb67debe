WITH typed AS (FROM flights)
SELECT flight_id, part_of_day, is_weekend, season, flight_date, daily_flight_volume FROM ($derived)
