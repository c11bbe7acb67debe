(list_count([$codes]) = 3 AND len([x FOR x IN [$numeric_predictors] IF NOT isnan(x)]) = 10
 AND coalesce(isfinite(arr_delay), false))
