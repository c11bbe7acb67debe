SELECT row_number() OVER (ORDER BY record_id)::INTEGER AS place, * FROM ($converted_year) QUALIFY place <= 20
