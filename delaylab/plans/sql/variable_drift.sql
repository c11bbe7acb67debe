WITH sides AS (
    SELECT 'history' AS side, flight_id AS id, $numeric_predictors FROM flights WHERE cancelled = 0
    UNION
    SELECT 'new', leg_id, $numeric_predictors FROM departures WHERE cancelled = 0
),
cells AS (
    SELECT column_name, raw,
           CASE WHEN side = 'history' AND NOT isnan(raw) THEN raw END AS old,
           CASE WHEN side = 'new' AND NOT isnan(raw) THEN raw END AS new
    FROM sides UNPIVOT INCLUDE NULLS (raw FOR column_name IN ($numeric_predictors))
),
gaps AS (
    SELECT *, count(old) OVER so_far / nullif(count(old) OVER whole, 0)
            - count(new) OVER so_far / nullif(count(new) OVER whole, 0) AS gap
    FROM cells
    WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY raw)
)
SELECT column_name, count(old) AS n_history, count(new) AS n_new,
       avg(old) AS mean_history, avg(new) AS mean_new, max(abs(gap)) AS ks_distance
FROM gaps
GROUP BY column_name
