WITH counted AS (FROM flights WHERE cancelled = 0),
ranks AS ($ranks),
stacked AS (
    SELECT 'all' AS span, column_name, raw
    FROM (SELECT $numeric_predictors, flight_year, taxi_out, arr_delay, $encoded_codes FROM counted)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, n, n_null, mean, stddev, min_value, max_value, skewness, kurtosis,
       q1, q3, lower_fence, upper_fence, n_outliers
FROM ($profile)
