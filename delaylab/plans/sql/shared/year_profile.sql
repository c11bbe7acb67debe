-- The statistics of the numeric predictors and the cancelled flag, over the whole loosely typed year.
WITH stacked AS (
    SELECT 'all' AS span, column_name, raw
    FROM ($converted_year) UNPIVOT INCLUDE NULLS (raw FOR column_name IN ($numeric_predictors, cancelled))
)
FROM ($profile)
