SELECT record_id, $allowed FROM ($converted_year)
