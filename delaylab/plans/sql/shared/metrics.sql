sqrt(avg((arr_delay - dep_delay) ** 2)) AS rmse,
avg(abs(arr_delay - dep_delay)) AS mae,
avg((arr_delay - dep_delay) ** 2) AS mse,
CASE WHEN min(arr_delay) < max(arr_delay) THEN 1 - avg((arr_delay - dep_delay) ** 2) / var_pop(arr_delay) END AS r2
