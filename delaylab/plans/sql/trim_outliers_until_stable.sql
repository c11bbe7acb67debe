WITH RECURSIVE passes AS (
    SELECT column_name, [x FOR x IN list_sort(list(raw)) IF NOT isnan(x)] AS kept, len(kept) AS n_start,
           -1 AS n_rounds, true AS shrank, NULL::DOUBLE AS lower_fence, NULL::DOUBLE AS upper_fence
    FROM flights UNPIVOT INCLUDE NULLS (raw FOR column_name IN ($numeric_predictors, arr_delay))
    WHERE cancelled = 0
    GROUP BY column_name
    UNION ALL
    SELECT column_name, [x FOR x IN kept IF x BETWEEN low AND high] AS inside, n_start,
           n_rounds + 1, len(inside) < len(kept), low, high
    FROM (
        SELECT *, kept[ceil(len(kept) / 4)::BIGINT] AS q1, kept[ceil(3 * len(kept) / 4)::BIGINT] AS q3,
               q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM passes
        WHERE shrank
    )
)
SELECT column_name, n_start, len(kept) AS n_kept, n_rounds, lower_fence, upper_fence FROM passes WHERE NOT shrank
