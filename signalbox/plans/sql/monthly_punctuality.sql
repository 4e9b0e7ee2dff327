WITH months AS (
    SELECT date_trunc('month', service_day)::date AS month_start, coalesce(category, '') AS category,
           count(*) AS runs, count(*) FILTER (is_cancelled) AS cancelled,
           count(loose_arr) FILTER (NOT is_cancelled) AS measured,
           count(*) FILTER (NOT is_cancelled AND loose_arr <= 5) / nullif(measured, 0) AS on_time_share
    FROM history_runs
    GROUP BY 1, 2
)
SELECT m.*, m.on_time_share - p.on_time_share AS share_change
FROM months m
LEFT JOIN months p ON p.category = m.category AND p.month_start + INTERVAL 1 MONTH = m.month_start
