-- The count and the frequency rank of every category in the table counted.
SELECT column_name, code, count(*) AS n_rows,
       CASE WHEN code IS NOT NULL
            THEN row_number() OVER (PARTITION BY column_name ORDER BY code IS NULL, count(*) DESC, code) - 1
       END::DOUBLE AS code_index,
       count(code) OVER (PARTITION BY column_name) AS n_codes
FROM (SELECT *, $calendar FROM counted) UNPIVOT INCLUDE NULLS (code FOR column_name IN ($codes, season, part_of_day))
GROUP BY column_name, code
