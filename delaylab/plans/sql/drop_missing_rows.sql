SELECT flight_id, $allowed FROM flights WHERE NOT isnan(arr_delay) AND NOT isnan(distance)
