SELECT flight_id, origin, scheduled_hour,
       CASE WHEN origin IS NOT NULL AND list_count([flight_year, flight_month, day_of_month, scheduled_hour]) = 4
            THEN count(*) OVER (PARTITION BY origin, flight_year, flight_month, day_of_month, scheduled_hour)
       END AS hourly_departures
FROM (SELECT *, if(crs_dep_time BETWEEN 1 AND 2400 AND crs_dep_time % 100 < 60, crs_dep_time // 100, NULL)
                    AS scheduled_hour
      FROM flights WHERE cancelled = 0)
