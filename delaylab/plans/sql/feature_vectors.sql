WITH typed AS ($converted_year), counted AS (FROM typed), ranks AS ($ranks)
SELECT record_id, features FROM ($labeled)
