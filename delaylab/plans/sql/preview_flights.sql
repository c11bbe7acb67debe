SELECT row_number() OVER (ORDER BY flight_year, flight_month, day_of_month, crs_dep_time, flight_id)::INTEGER AS place,
       flight_id, flight_year, flight_month, day_of_month, crs_dep_time,
       unique_carrier, flight_num, origin, dest, dep_delay, arr_delay
FROM flights
WHERE cancelled = 0
QUALIFY place <= 20
