SELECT flight_year, flight_month, day_of_month,
       count(*) FILTER (cancelled = 0) AS daily_flight_volume,
       count(*) FILTER (cancelled = 1) AS n_cancelled,
       count(*) FILTER (cancelled = 0 AND NOT isnan(arr_delay)) AS n_labeled,
       avg(arr_delay) FILTER (cancelled = 0 AND NOT isnan(arr_delay)) AS mean_arr_delay
FROM flights
GROUP BY flight_year, flight_month, day_of_month
