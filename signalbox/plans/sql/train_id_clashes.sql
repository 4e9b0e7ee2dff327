SELECT train_id, service_day, count(*) AS row_count,
       strftime(min(dep_clock), '%H:%M') AS first_departure,
       strftime(max(dep_clock), '%H:%M') AS last_departure
FROM history
WHERE train_id != ''
GROUP BY train_id, service_day
HAVING first_departure != last_departure
