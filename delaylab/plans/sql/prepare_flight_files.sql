WITH typed AS MATERIALIZED ($parsed_lines), counted AS (FROM typed WHERE cancelled = 0), ranks AS ($ranks)
SELECT file_name, flight_year, flight_month, day_of_month, day_of_week, dep_time, crs_dep_time, crs_arr_time,
       flight_num, tail_num, crs_elapsed_time, arr_delay, dep_delay, distance, taxi_out, cancellation_code,
       $encoded_codes, is_weekend, flight_date, daily_flight_volume, season_vec, part_of_day_vec
FROM ($derived)
WHERE arr_delay IS NOT NULL AND distance IS NOT NULL
