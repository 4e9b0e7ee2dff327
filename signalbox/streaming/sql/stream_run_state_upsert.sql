SELECT train_id, service_day, loose_dep AS dep_delay, loose_arr AS arr_delay, measures,
       min(polled_at) OVER run AS first_seen, max(polled_at) OVER run AS last_seen,
       count(*) OVER run AS line_count
FROM valid_feed
WINDOW run AS (PARTITION BY train_id, service_day)
QUALIFY last_of_run
