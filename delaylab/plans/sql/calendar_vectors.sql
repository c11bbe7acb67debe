WITH typed AS ($converted_year)
SELECT record_id, part_of_day_vec, season_vec FROM ($derived)
