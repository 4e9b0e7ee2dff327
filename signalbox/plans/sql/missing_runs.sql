WITH due AS (
    SELECT train_id, service_day + 7 * weeks::int AS service_day
    FROM history_runs, range(1, 5) AS later(weeks)
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT service_day, count(*) AS expected, count(*) FILTER (row_id IS NULL) AS missing,
       missing / expected AS missing_share
FROM due LEFT JOIN history_runs USING (train_id, service_day)
WHERE service_day <= (SELECT max(service_day) FROM due JOIN history_runs USING (train_id, service_day))
GROUP BY service_day
