SELECT flight_year, flight_month, day_of_month, unique_carrier, flight_num, origin, crs_dep_time,
       count(*) AS n_records, min(flight_id) AS first_flight_id,
       min(arr_delay) AS min_arr_delay, max(arr_delay) AS max_arr_delay
FROM flights
WHERE cancelled = 0 AND NOT isnan(arr_delay) AND unique_carrier IS NOT NULL AND origin IS NOT NULL
  AND list_count([flight_year, flight_month, day_of_month, flight_num, crs_dep_time]) = 5
GROUP BY ALL
HAVING min(arr_delay) < max(arr_delay)
