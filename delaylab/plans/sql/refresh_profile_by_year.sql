WITH cells AS (
    SELECT flight_year, column_name, if(isnan(raw), NULL, raw) AS value
    FROM flights UNPIVOT INCLUDE NULLS (raw FOR column_name IN ($numeric_predictors))
    WHERE cancelled = 0
),
so_far AS (
    SELECT *, value - avg(value) OVER (PARTITION BY through_year, column_name) AS gap
    FROM cells JOIN (SELECT DISTINCT flight_year AS through_year FROM cells) ON flight_year <= through_year
)
SELECT through_year, column_name, $moments FROM so_far GROUP BY through_year, column_name
