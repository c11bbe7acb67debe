SELECT season, $summary FROM ($year_delays) GROUP BY season
