WITH flown AS (
    SELECT *, if(isnan(arr_delay) OR list_count([flight_year, flight_month, day_of_month]) < 3, NULL, arr_delay) AS delay,
           -- A flight without a full date sorts first, where it has no past.
           if(list_count([flight_year, flight_month, day_of_month]) = 3, [flight_year, flight_month, day_of_month], [])
               AS date
    FROM flights
    WHERE cancelled = 0
)
SELECT flight_id,
       count(delay) FILTER (origin IS NOT NULL) OVER of_origin AS n_origin,
       avg(delay) FILTER (origin IS NOT NULL) OVER of_origin AS origin_delay,
       count(delay) FILTER (dest IS NOT NULL) OVER of_dest AS n_dest,
       avg(delay) FILTER (dest IS NOT NULL) OVER of_dest AS dest_delay,
       count(delay) FILTER (unique_carrier IS NOT NULL AND flight_num IS NOT NULL) OVER of_service AS n_service,
       avg(delay) FILTER (unique_carrier IS NOT NULL AND flight_num IS NOT NULL) OVER of_service AS service_delay
FROM flown
WINDOW of_origin AS (PARTITION BY origin ORDER BY date GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       of_dest AS (PARTITION BY dest ORDER BY date GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       of_service AS (
           PARTITION BY unique_carrier, flight_num ORDER BY date GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       )
