SELECT column_name, n_distinct, n_distinct = 1 AS is_constant
FROM (SELECT count(DISTINCT [COLUMNS(*)]) FROM flights) UNPIVOT (n_distinct FOR column_name IN ($allowed))
