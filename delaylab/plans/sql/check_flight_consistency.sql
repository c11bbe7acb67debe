WITH checked AS (
    SELECT *,
           CASE WHEN flight_year BETWEEN 1 AND 9999
                THEN TRY(make_date(flight_year, flight_month, day_of_month)) END AS scheduled,
           [clock BETWEEN 1 AND 2400 AND clock % 100 < 60 FOR clock IN [dep_time, crs_dep_time, crs_arr_time]] AS valid
    FROM flights
)
SELECT flight_id, 'date' AS problem FROM checked
WHERE list_count([flight_year, flight_month, day_of_month]) = 3 AND scheduled IS NULL
UNION ALL
SELECT flight_id, 'weekday' FROM checked WHERE isodow(scheduled) <> day_of_week
UNION ALL
SELECT flight_id, 'clock' FROM checked WHERE list_contains(valid, false)
UNION ALL
SELECT flight_id, 'dep_delay' FROM checked
WHERE valid[1] AND valid[2] AND NOT isnan(dep_delay)
  AND ((dep_time // 100 - crs_dep_time // 100) * 60.0 + dep_time % 100 - crs_dep_time % 100 - dep_delay) % 1440 <> 0
