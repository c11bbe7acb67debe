SELECT column_name, skewness FROM ($year_profile)
