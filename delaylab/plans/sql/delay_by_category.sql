WITH fence AS (SELECT upper_fence FROM ($history_profile) WHERE column_name = 'arr_delay')
SELECT column_name, code, count(*) AS n_flights, avg(arr_delay) AS mean_delay, stddev_samp(arr_delay) AS stddev_delay,
       quantile_disc(arr_delay, 0.5) AS median_delay, count(*) FILTER (arr_delay > (FROM fence)) AS n_extreme
FROM flights UNPIVOT (code FOR column_name IN ($codes))
WHERE cancelled = 0 AND NOT isnan(arr_delay)
GROUP BY column_name, code
