WITH cells AS (
    SELECT flight_id, column_name, if(isnan(raw), NULL, raw) AS number, NULL AS code
    FROM (SELECT * EXCLUDE ($codes, tail_num, cancellation_code) FROM flights)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (flight_id))))
    UNION ALL
    SELECT flight_id, column_name, NULL, code
    FROM flights UNPIVOT INCLUDE NULLS (code FOR column_name IN ($codes, tail_num, cancellation_code))
),
judged AS (
    SELECT *, number < min_value AS is_below, number > max_value AS is_above,
           NOT list_contains(allowed_codes, code) AS is_bad_code
    FROM cells JOIN flight_fields USING (column_name)
)
SELECT column_name, count(*) - count(number) - count(code) AS n_missing,
       count(*) FILTER (is_below) AS n_below,
       count(*) FILTER (is_above) AS n_above,
       count(*) FILTER (is_bad_code) AS n_bad_code,
       min(flight_id) FILTER (is_below OR is_above OR is_bad_code) AS first_bad_flight_id
FROM judged
GROUP BY column_name
