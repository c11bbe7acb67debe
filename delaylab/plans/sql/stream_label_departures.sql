SELECT DISTINCT report_id, leg_id, $numeric_predictors, $codes,
       arr_delay AS label, arrivals.sent_at AT TIME ZONE 'UTC' AS label_sent_at
FROM departures JOIN arrivals USING (leg_id)
WHERE cancelled = 0 AND NOT isnan(arr_delay)
  AND arrivals.event_at BETWEEN departures.event_at AND departures.event_at + INTERVAL 24 HOURS
