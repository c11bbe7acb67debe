WITH stacked AS (
    SELECT flight_year AS span, column_name, raw
    FROM flights UNPIVOT INCLUDE NULLS (raw FOR column_name IN ($numeric_predictors, taxi_out, arr_delay))
    WHERE cancelled = 0 AND flight_year IS NOT NULL
)
SELECT span AS flight_year, column_name, n, mean, stddev, q1, median, q3, n_outliers FROM ($profile)
