CASE WHEN dep_time IS NULL THEN NULL
     WHEN floor(dep_time / 100) BETWEEN 5 AND 11 THEN 'Morning'
     WHEN floor(dep_time / 100) BETWEEN 12 AND 17 THEN 'Afternoon'
     WHEN floor(dep_time / 100) BETWEEN 18 AND 22 THEN 'Evening'
     ELSE 'Night' END AS part_of_day,
CASE WHEN day_of_week IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
CASE WHEN flight_month IN (12, 1, 2) THEN 'Winter'
     WHEN flight_month IN (3, 4, 5) THEN 'Spring'
     WHEN flight_month IN (6, 7, 8) THEN 'Summer'
     ELSE 'Autumn' END AS season,
concat_ws('-', flight_month, day_of_month) AS flight_date
