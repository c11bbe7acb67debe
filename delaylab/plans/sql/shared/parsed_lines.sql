SELECT file_name, verdict,
       ints[1] AS flight_year, ints[2] AS flight_month, ints[3] AS day_of_month, ints[4] AS day_of_week,
       ints[5] AS dep_time, ints[6] AS crs_dep_time, ints[7] AS arr_time, ints[8] AS crs_arr_time,
       texts[9] AS unique_carrier, ints[10] AS flight_num, texts[11] AS tail_num,
       ints[12] AS actual_elapsed_time, ints[13] AS crs_elapsed_time, ints[14] AS air_time,
       doubles[15] AS arr_delay, doubles[16] AS dep_delay, texts[17] AS origin, texts[18] AS dest,
       doubles[19] AS distance, ints[20] AS taxi_in, ints[21] AS taxi_out,
       ints[22] AS cancelled, texts[23] AS cancellation_code, ints[24] AS diverted,
       ints[25] AS carrier_delay, ints[26] AS weather_delay, ints[27] AS nas_delay,
       ints[28] AS security_delay, ints[29] AS late_aircraft_delay
FROM ($judged_lines)
WHERE verdict <> 'blank'
