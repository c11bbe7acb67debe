SELECT DISTINCT leg_id, event_at AT TIME ZONE 'UTC' AS event_at, $calendar FROM departures WHERE cancelled = 0
