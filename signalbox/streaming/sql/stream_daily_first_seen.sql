SELECT train_id, service_day, line_id, polled_at, dep_station, arr_delay
FROM valid_feed
WHERE abs(service_day - polled_at::date) <= 2
QUALIFY row_number() OVER (PARTITION BY train_id, service_day ORDER BY polled_at, line_id) = 1
