WITH typed AS (FROM flights), counted AS (FROM flights WHERE cancelled = 0), ranks AS ($ranks)
SELECT flight_id, features, label FROM ($labeled)
