SELECT flight_year, count(*) AS n_rows,
       count(*) FILTER (fate = 'cancelled') AS n_lost_cancelled,
       count(*) FILTER (fate = 'missing') AS n_lost_missing,
       count(*) FILTER (fate = 'assembly') AS n_lost_assembly,
       count(*) FILTER (fate = 'usable') AS n_usable,
       n_usable / n_rows AS usable_share
FROM (
    SELECT flight_year,
           CASE WHEN cancelled IS DISTINCT FROM 0 THEN 'cancelled'
                WHEN coalesce(isnan(arr_delay) OR isnan(distance), true) THEN 'missing'
                WHEN NOT $is_usable THEN 'assembly'
                ELSE 'usable' END AS fate
    FROM flights
)
GROUP BY flight_year
