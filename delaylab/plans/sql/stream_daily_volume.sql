SELECT flight_year, flight_month, day_of_month,
       count(DISTINCT leg_id) FILTER (cancelled = 0) AS daily_flight_volume,
       count(DISTINCT leg_id) FILTER (cancelled = 1) AS n_cancelled,
       max(sent_at) AT TIME ZONE 'UTC' AS last_sent_at
FROM departures
GROUP BY flight_year, flight_month, day_of_month
