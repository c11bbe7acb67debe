SELECT flight_year, flight_month, count(*) AS n_rows, count(DISTINCT file_name) AS n_files,
       count(*) FILTER (cancelled = 1) AS n_cancelled, count(arr_delay) AS n_labeled, sum(arr_delay) AS total_arr_delay
FROM ($parsed_lines)
WHERE verdict = 'good'
GROUP BY flight_year, flight_month
