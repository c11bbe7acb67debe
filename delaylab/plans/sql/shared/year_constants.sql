SELECT column_name
FROM (SELECT COLUMNS(*)::VARCHAR FROM year_extract) UNPIVOT INCLUDE NULLS (value FOR column_name IN ($fields))
GROUP BY column_name
HAVING count(DISTINCT [value]) = 1
