SELECT column_name, n_outliers FROM ($year_profile)
