SELECT dimension, segment, count(*) AS n_rows, avg(arr_delay - dep_delay) AS mean_error, $metrics
FROM (SELECT *, $calendar FROM flights)
UNPIVOT INCLUDE NULLS (segment FOR dimension IN (unique_carrier, origin, season, part_of_day))
WHERE cancelled = 0 AND NOT isnan(arr_delay) AND NOT isnan(dep_delay)
GROUP BY dimension, segment
