SELECT count(*) AS n_rows, $metrics FROM flights WHERE cancelled = 0 AND NOT isnan(arr_delay) AND NOT isnan(dep_delay)
