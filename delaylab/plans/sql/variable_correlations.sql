WITH cells AS (
    SELECT flight_id, column_name, if(isnan(raw), NULL, raw) AS value
    FROM flights UNPIVOT INCLUDE NULLS (raw FOR column_name IN ($numeric_predictors, arr_delay))
    WHERE cancelled = 0
)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS n,
       CASE WHEN count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
             AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1
            THEN corr(a.value, b.value) END AS correlation
FROM cells AS a JOIN cells AS b ON a.flight_id = b.flight_id AND a.column_name < b.column_name
GROUP BY column_a, column_b
