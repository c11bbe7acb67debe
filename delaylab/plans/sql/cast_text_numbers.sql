SELECT record_id, dep_time, dep_delay, distance, arr_delay FROM ($converted_year)
