SELECT span AS flight_year, column_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(*) FILTER (column_name IN ('arr_delay', 'dep_delay', 'distance') AND value LIKE '%nan') AS n_nan
FROM (SELECT flight_year AS span, COLUMNS(*)::VARCHAR FROM flights)
UNPIVOT INCLUDE NULLS (value FOR column_name IN ($fields))
GROUP BY span, column_name
