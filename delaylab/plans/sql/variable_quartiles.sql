SELECT column_name, q1, median, q3 FROM ($year_profile)
