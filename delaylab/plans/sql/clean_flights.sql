SELECT * EXCLUDE (cancelled) FROM (SELECT flight_id, $allowed FROM flights) WHERE cancelled = 0
