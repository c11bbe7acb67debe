SELECT leg_id, legs.leg_id IS NOT NULL AS has_departure, $known_at_take_off, report_id, arr_delay
FROM (SELECT DISTINCT * FROM departures) AS legs FULL JOIN ($latest_reports) USING (leg_id)
