SELECT $calendar, if(isnan(arr_delay), NULL, arr_delay) AS value FROM ($converted_year) WHERE cancelled = 0
