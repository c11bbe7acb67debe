WITH typed AS (FROM flights)
SELECT flight_id, season_vec, part_of_day_vec FROM ($derived)
