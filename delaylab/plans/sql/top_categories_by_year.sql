WITH counts AS (
    SELECT flight_year, column_name, code, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY flight_year, column_name) AS share
    FROM flights UNPIVOT INCLUDE NULLS (code FOR column_name IN ($codes))
    WHERE cancelled = 0 AND flight_year IS NOT NULL
    GROUP BY flight_year, column_name, code
)
SELECT flight_year, column_name,
       row_number() OVER (PARTITION BY flight_year, column_name ORDER BY n_rows DESC, code)::INTEGER AS place,
       code, n_rows, share
FROM counts
WHERE code IS NOT NULL
QUALIFY place <= 20
