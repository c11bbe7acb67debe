SELECT flight_date, $summary FROM ($year_delays) GROUP BY flight_date
