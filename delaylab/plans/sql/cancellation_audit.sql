SELECT unique_carrier, count(*) AS n_rows,
       count(*) FILTER (cancelled = 0) AS n_kept,
       count(*) FILTER (cancelled = 1) AS n_cancelled,
       n_rows - n_kept - n_cancelled AS n_bad_flag,
       count(*) FILTER (cancelled = 1 AND cancellation_code = 'A') AS n_airline,
       count(*) FILTER (cancelled = 1 AND cancellation_code = 'B') AS n_weather,
       count(*) FILTER (cancelled = 1 AND cancellation_code = 'C') AS n_system,
       count(*) FILTER (cancelled = 1 AND cancellation_code = 'D') AS n_security,
       n_cancelled - n_airline - n_weather - n_system - n_security AS n_no_reason
FROM flights
GROUP BY unique_carrier
