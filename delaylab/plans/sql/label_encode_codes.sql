WITH counted AS (FROM flights), ranks AS ($ranks)
SELECT flight_id, $encoded_codes FROM flights
