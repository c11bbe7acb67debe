-- The flights of the table typed that took off, with calendar features, one-hot arrays and the day's volume.
WITH counted AS (FROM typed WHERE cancelled = 0),
vectors AS (SELECT *, [(slot = code_index)::DOUBLE FOR slot IN range(n_codes - 1)] AS slots FROM ($ranks))
SELECT *, count(*) OVER (PARTITION BY flight_year, flight_date) AS daily_flight_volume,
       (SELECT slots FROM vectors WHERE column_name = 'season' AND code = season) AS season_vec,
       (SELECT slots FROM vectors WHERE column_name = 'part_of_day' AND code = part_of_day) AS part_of_day_vec
FROM (SELECT *, $calendar FROM counted)
