WITH constants AS (
    SELECT span,
           string_agg(column_name, ',' ORDER BY list_position(string_split('$allowed', ', '), column_name)) AS names
    FROM (SELECT flight_year AS span, count(DISTINCT [COLUMNS(*)]) FROM flights GROUP BY flight_year)
    UNPIVOT (n_distinct FOR column_name IN ($allowed))
    WHERE n_distinct = 1
    GROUP BY span
)
SELECT flight_year, count(*) AS n_rows, any_value(names) AS constant_columns,
       count(DISTINCT season) FILTER (cancelled = 0) AS n_seasons,
       count(DISTINCT unique_carrier) FILTER (cancelled = 0) AS n_carriers,
       count(DISTINCT origin) FILTER (cancelled = 0) AS n_origins,
       count(DISTINCT dest) FILTER (cancelled = 0) AS n_dests,
       greatest(250, n_carriers, n_origins, n_dests) AS bins_needed
FROM (SELECT *, $calendar FROM flights) JOIN constants ON flight_year IS NOT DISTINCT FROM span
GROUP BY flight_year
