SELECT part_of_day, $summary FROM ($year_delays) GROUP BY part_of_day
