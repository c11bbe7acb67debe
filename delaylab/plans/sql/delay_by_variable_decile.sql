WITH cells AS (
    SELECT column_name, value, arr_delay
    FROM flights UNPIVOT (value FOR column_name IN ($numeric_predictors))
    WHERE cancelled = 0 AND NOT isnan(arr_delay) AND NOT isnan(value)
),
cuts AS (
    SELECT column_name, [ordered[ceil(i * len(ordered) / 10)::BIGINT] FOR i IN range(1, 10)] AS points
    FROM (SELECT column_name, list_sort(list(value)) AS ordered FROM cells GROUP BY column_name)
)
SELECT column_name, decile, count(*) AS n_rows, min(value) AS min_value, max(value) AS max_value,
       avg(arr_delay) AS mean_arr_delay
FROM (SELECT *, 1 + len([p FOR p IN points IF p < value])::INTEGER AS decile FROM cells JOIN cuts USING (column_name))
GROUP BY column_name, decile
