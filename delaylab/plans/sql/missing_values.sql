SELECT column_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(*) FILTER (column_name IN ('arr_delay', 'dep_delay', 'distance') AND value LIKE '%nan') AS n_nan
FROM (SELECT COLUMNS(*)::VARCHAR FROM ($converted_year)) UNPIVOT INCLUDE NULLS (value FOR column_name IN ($allowed))
GROUP BY column_name
