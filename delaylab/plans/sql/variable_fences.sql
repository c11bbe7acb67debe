SELECT column_name, lower_fence, upper_fence FROM ($year_profile)
