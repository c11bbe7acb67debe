SELECT is_weekend, $summary FROM ($year_delays) GROUP BY is_weekend
