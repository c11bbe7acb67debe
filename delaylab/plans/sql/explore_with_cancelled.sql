WITH stacked AS (
    SELECT 'all' AS span, column_name, raw
    FROM ($converted_year) UNPIVOT INCLUDE NULLS (raw FOR column_name IN ($numeric_predictors, flight_year, cancelled))
    WHERE column_name NOT IN ($year_constants)
)
SELECT column_name, n, n_null, mean, stddev, min_value, max_value, skewness, kurtosis,
       lower_fence, upper_fence, n_outliers
FROM ($profile)
