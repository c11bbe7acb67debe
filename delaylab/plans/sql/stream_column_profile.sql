WITH cells AS (
    SELECT (event_at AT TIME ZONE 'UTC')::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start,
           column_name, if(isnan(raw), NULL, raw) AS value
    FROM (SELECT DISTINCT * FROM departures)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (dep_delay, distance, crs_elapsed_time))
    WHERE cancelled = 0
)
SELECT window_start, column_name, $summary FROM cells GROUP BY window_start, column_name
