WITH counted AS (FROM flights WHERE cancelled = 0), ranks AS ($ranks)
SELECT leg_id,
       coalesce(legs.unique_carrier_encoded, (SELECT count(DISTINCT unique_carrier) FROM counted))
           AS unique_carrier_encoded,
       coalesce(legs.origin_encoded, (SELECT count(DISTINCT origin) FROM counted)) AS origin_encoded,
       coalesce(legs.dest_encoded, (SELECT count(DISTINCT dest) FROM counted)) AS dest_encoded,
       3 - list_count([legs.unique_carrier_encoded, legs.origin_encoded, legs.dest_encoded])::INTEGER AS n_unknown
FROM (SELECT DISTINCT leg_id, $encoded_codes FROM departures WHERE cancelled = 0) AS legs
