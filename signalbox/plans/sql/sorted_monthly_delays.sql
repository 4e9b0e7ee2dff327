SELECT date_trunc('month', service_day)::date AS month_start, coalesce(category, '') AS category,
       list(loose_arr ORDER BY loose_arr) AS delays
FROM history
WHERE service_day IS NOT NULL AND loose_arr IS NOT NULL
GROUP BY 1, 2
