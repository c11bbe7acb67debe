WITH keyed AS (
    SELECT flight_id,
           concat('42:', flight_year, ':', flight_month, ':', day_of_month, ':', unique_carrier, ':', flight_num,
                  ':', origin, ':', crs_dep_time) AS key_text
    FROM flights
    WHERE cancelled = 0
)
SELECT flight_id, (('0x' || md5(key_text)[:8])::BIGINT % 100)::INTEGER AS bucket,
       CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS side
FROM keyed
