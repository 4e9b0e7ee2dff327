SELECT train_id, min(service_day) AS first_day, max(service_day) AS last_day,
       count(*)::int AS day_count, sum(loose_arr)::bigint AS total_delay
FROM (SELECT *, service_day - row_number() OVER (PARTITION BY train_id ORDER BY service_day)::int
                    AS streak
      FROM history_runs
      WHERE loose_arr > 5)
GROUP BY train_id, streak
HAVING count(*) >= 3
