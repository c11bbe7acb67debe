WITH counted AS ($converted_year), ranks AS ($ranks)
SELECT * EXCLUDE ($codes), $encoded_codes FROM counted
