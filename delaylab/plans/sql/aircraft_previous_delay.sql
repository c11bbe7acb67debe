WITH legs AS (
    SELECT flight_id, dense_rank() OVER day::INTEGER AS leg_no,
           max({'due': crs_dep_time, 'delay': dep_delay}) OVER (day GROUPS BETWEEN 1 PRECEDING AND 1 PRECEDING) AS previous
    FROM flights
    WHERE cancelled = 0 AND list_count([flight_year, flight_month, day_of_month]) = 3
      AND regexp_full_match(upper(trim(tail_num)), '[A-Z0-9-]{1,10}')
      AND upper(trim(tail_num)) NOT IN ('0', '000000', 'NOTAIL', 'UNKNOW', 'UNKNOWN')
      AND crs_dep_time BETWEEN 1 AND 2400 AND crs_dep_time % 100 < 60 AND NOT isnan(dep_delay)
    WINDOW day AS (PARTITION BY tail_num, flight_year, flight_month, day_of_month
                   ORDER BY round(crs_dep_time // 100 * 60 + crs_dep_time % 100 + dep_delay))
)
SELECT flight_id, tail_num, crs_dep_time, leg_no,
       previous.due AS previous_crs_dep_time, previous.delay AS previous_dep_delay
FROM flights LEFT JOIN legs USING (flight_id)
WHERE cancelled = 0
