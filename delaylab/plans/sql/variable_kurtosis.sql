SELECT column_name, kurtosis FROM ($year_profile)
