SELECT service_day, count(*) AS runs, count(*) FILTER (f.first_of_train) AS published,
       count(*) FILTER (NOT f.first_of_train) AS suppressed,
       count(*) FILTER (f.first_of_train AND f.arr_delay != l.arr_delay) AS stale
FROM valid_feed f JOIN valid_feed l USING (train_id, service_day)
WHERE f.first_of_run AND l.last_of_run
GROUP BY service_day
