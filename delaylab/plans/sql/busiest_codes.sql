SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, code)::INTEGER AS place,
       code, count(*) AS n_rows, count(*) / (SELECT count(*) FROM year_extract) AS share
FROM year_extract UNPIVOT (code FOR column_name IN ($codes))
GROUP BY column_name, code
QUALIFY place <= 20
