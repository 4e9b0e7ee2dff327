SELECT train_id, service_day, loose_arr AS arr_delay, coalesce(own, network) AS forecast,
       CASE WHEN own IS NOT NULL THEN 'train' WHEN network IS NOT NULL THEN 'network' ELSE 'none' END
           AS basis
FROM (SELECT *,
             avg(loose_arr) OVER (PARTITION BY train_id ORDER BY service_day
                 RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS own,
             avg(loose_arr) OVER (ORDER BY service_day
                 RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS network
      FROM history_runs)
