WITH numbers AS (
    SELECT unique_carrier, flight_num, count(*) AS n_flights,
           quantile_disc(arr_delay, 0.5) AS median_delay, avg(arr_delay) AS mean_delay
    FROM flights
    WHERE cancelled = 0 AND unique_carrier IS NOT NULL AND flight_num IS NOT NULL AND NOT isnan(arr_delay)
    GROUP BY unique_carrier, flight_num
    HAVING count(*) >= 5
)
SELECT unique_carrier, row_number() OVER latest_first::INTEGER AS place, flight_num, n_flights, median_delay, mean_delay
FROM numbers
WINDOW latest_first AS (PARTITION BY unique_carrier ORDER BY median_delay DESC, n_flights DESC, flight_num)
QUALIFY place <= 20
