$summary,
CASE WHEN min(value) < max(value) THEN avg(gap ** 3) / avg(gap ** 2) ** 1.5 END AS skewness,
CASE WHEN min(value) < max(value) THEN avg(gap ** 4) / avg(gap ** 2) ** 2 - 3 END AS kurtosis
