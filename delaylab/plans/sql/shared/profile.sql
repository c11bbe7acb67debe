-- Every statistic of each variable in the table stacked(span, column_name, raw).
WITH numbers AS (SELECT *, if(isnan(raw), NULL, raw::DOUBLE) AS value FROM stacked),
centres AS (
    SELECT span, column_name, avg(value) AS centre,
           list_sort(list(value))[ceil(count(value) / 4)::BIGINT] AS q1,
           list_sort(list(value))[ceil(count(value) / 2)::BIGINT] AS median,
           list_sort(list(value))[ceil(3 * count(value) / 4)::BIGINT] AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence,
           q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM numbers
    GROUP BY span, column_name
)
SELECT span, column_name, q1, median, q3, lower_fence, upper_fence, $moments,
       count(*) - count(raw) AS n_null,
       count(*) FILTER (value < lower_fence OR value > upper_fence) AS n_outliers
FROM (SELECT *, value - centre AS gap FROM numbers JOIN centres USING (span, column_name))
GROUP BY span, column_name, q1, median, q3, lower_fence, upper_fence
