SELECT DISTINCT leg_id, column_name, observed, lower_fence, upper_fence
FROM departures UNPIVOT (observed FOR column_name IN (dep_delay, distance, crs_elapsed_time))
JOIN ($history_profile) USING (column_name)
WHERE cancelled = 0 AND NOT isnan(observed) AND observed NOT BETWEEN lower_fence AND upper_fence
