WITH stored AS (SELECT count(*) - count(COLUMNS(*)) FROM year_extract WHERE cancelled = 0),
converted AS (SELECT count(*) - count(COLUMNS(*)) FROM ($converted_year) WHERE cancelled = 0)
SELECT column_name, n_null, n_null - n_stored AS n_from_text
FROM (SELECT column_name, n_null FROM converted UNPIVOT (n_null FOR column_name IN ($allowed)))
JOIN (SELECT column_name, n_stored FROM stored UNPIVOT (n_stored FOR column_name IN ($allowed))) USING (column_name)
WHERE n_null > 0
