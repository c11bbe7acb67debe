WITH placed AS (
    SELECT *,
           quantile_disc(crs_elapsed_time::DOUBLE, [0.25, 0.75]) OVER (PARTITION BY origin, dest) AS own,
           quantile_disc(crs_elapsed_time::DOUBLE, [0.25, 0.75]) OVER () AS pooled
    FROM flights
    WHERE cancelled = 0 AND origin IS NOT NULL AND dest IS NOT NULL AND crs_elapsed_time IS NOT NULL
)
SELECT flight_id, origin, dest, crs_elapsed_time,
       own[1] - 1.5 * (own[2] - own[1]) AS route_lower_fence,
       own[2] + 1.5 * (own[2] - own[1]) AS route_upper_fence,
       crs_elapsed_time < pooled[1] - 1.5 * (pooled[2] - pooled[1])
           OR crs_elapsed_time > pooled[2] + 1.5 * (pooled[2] - pooled[1]) AS outside_overall,
       crs_elapsed_time NOT BETWEEN route_lower_fence AND route_upper_fence AS outside_route
FROM placed
WHERE outside_overall OR outside_route
