SELECT season, part_of_day, is_weekend, count(*) AS n_flights,
       avg(arr_delay) AS mean_arr_delay, avg(if(isnan(dep_delay), NULL, dep_delay)) AS mean_dep_delay
FROM (SELECT *, $calendar FROM flights)
WHERE cancelled = 0 AND NOT isnan(arr_delay) AND NOT isnan(distance)
GROUP BY season, part_of_day, is_weekend
