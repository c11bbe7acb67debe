-- The allowed columns of the loosely typed year, with its four text numbers converted.
WITH doubles AS (
    SELECT * EXCLUDE (dep_time, dep_delay, distance, arr_delay),
           TRY_CAST(
               regexp_extract(
                   COLUMNS('^(dep_time|dep_delay|distance|arr_delay)$'), '(?i)^ *($decimal|nan|[+-]?inf(inity)?) *$', 1
               ) AS DOUBLE
           ) AS '\0'
    FROM year_extract
)
SELECT record_id, $allowed
FROM (SELECT * REPLACE (TRY_CAST(trunc(dep_time) AS INTEGER) AS dep_time) FROM doubles)
