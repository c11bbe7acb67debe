SELECT column_name, code, count(*) AS n_rows
FROM year_extract UNPIVOT INCLUDE NULLS (code FOR column_name IN ($codes))
GROUP BY column_name, code
