SELECT column_name, n, n_missing, mean, stddev, min_value, max_value FROM ($year_profile)
