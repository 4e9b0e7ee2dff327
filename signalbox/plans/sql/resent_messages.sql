SELECT date_trunc('hour', logged_at) AS hour_start, count(*) AS messages,
       count(*) FILTER (of_run = 1) AS new_runs,
       count(*) FILTER (of_run > 1 AND of_version = 1) AS revised,
       count(*) FILTER (of_version > 1) AS repeated
FROM (SELECT logged_at,
             row_number() OVER (PARTITION BY train_id, dep_time
                                ORDER BY logged_at, msg_offset) AS of_run,
             row_number() OVER (PARTITION BY train_id, dep_time, dep_delay, arr_delay
                                ORDER BY logged_at, msg_offset) AS of_version
      FROM decoded
      WHERE train_id IS NOT NULL AND dep_time IS NOT NULL)
GROUP BY hour_start
