-- The statistics of the numeric predictors and the target, over the flights that took off.
WITH stacked AS (
    SELECT 'all' AS span, column_name, raw
    FROM flights UNPIVOT INCLUDE NULLS (raw FOR column_name IN ($numeric_predictors, arr_delay))
    WHERE cancelled = 0
)
FROM ($profile)
