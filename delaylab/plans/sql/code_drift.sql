WITH sides AS (
    SELECT 'history' AS side, flight_id AS id, $codes FROM flights WHERE cancelled = 0
    UNION
    SELECT 'new', leg_id, $codes FROM departures WHERE cancelled = 0
),
counts AS (
    SELECT column_name, code, count(*) FILTER (side = 'history') AS n_history, count(*) FILTER (side = 'new') AS n_new
    FROM sides UNPIVOT (code FOR column_name IN ($codes))
    GROUP BY column_name, code
)
SELECT *,
       n_history / nullif(sum(n_history) OVER (PARTITION BY column_name), 0) AS share_history,
       n_new / nullif(sum(n_new) OVER (PARTITION BY column_name), 0) AS share_new,
       CASE WHEN n_history = 0 THEN 'unseen' WHEN n_new = 0 THEN 'gone' ELSE 'known' END AS status
FROM counts
