WITH cells AS (
    SELECT column_name, ints[22] = 0 AS took_off, coalesce(split_part(line_text, ',', field_no), '') AS text
    FROM ($judged_lines), flight_fields
    WHERE verdict <> 'blank' AND list_contains(string_split('$known_at_take_off', ', '), column_name)
      AND NOT list_contains(string_split('cancelled, $codes', ', '), column_name)
),
numbers AS (
    SELECT *, TRY_CAST(regexp_extract(text, '^$decimal$') AS DOUBLE) AS parsed,
           CASE WHEN took_off AND isfinite(parsed) THEN parsed END AS value
    FROM cells
),
measured AS (
    SELECT column_name, count(*) FILTER (took_off) AS n_rows,
           count(*) FILTER (took_off AND text IN ('', 'NA')) AS n_absent, $moments
    FROM (SELECT *, value - avg(value) OVER (PARTITION BY column_name) AS gap FROM numbers)
    GROUP BY column_name
    HAVING count(DISTINCT text) > 1
)
SELECT column_name, n, n_absent AS n_missing, n_rows - n - n_absent AS n_other_text,
       mean, stddev, min_value, max_value, skewness, kurtosis
FROM measured
