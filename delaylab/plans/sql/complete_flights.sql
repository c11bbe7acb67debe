SELECT * EXCLUDE (cancelled) FROM ($converted_year) WHERE cancelled = 0 AND NOT isnan(arr_delay) AND NOT isnan(distance)
