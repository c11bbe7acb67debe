SELECT (legs.event_at AT TIME ZONE 'UTC')::DATE AS event_date, count(*) AS n_legs, $metrics
FROM (SELECT DISTINCT * FROM departures) AS legs JOIN ($latest_reports) USING (leg_id)
WHERE cancelled = 0 AND NOT isnan(arr_delay) AND NOT isnan(dep_delay)
GROUP BY event_date
