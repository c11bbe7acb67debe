WITH inliers AS (
    SELECT flight_id
    FROM flights UNPIVOT (value FOR column_name IN ($numeric_predictors)) JOIN ($history_profile) USING (column_name)
    WHERE cancelled = 0 AND value BETWEEN lower_fence AND upper_fence
    GROUP BY flight_id
    HAVING count(*) = 10
)
SELECT flight_id, $numeric_predictors, arr_delay FROM flights JOIN inliers USING (flight_id)
