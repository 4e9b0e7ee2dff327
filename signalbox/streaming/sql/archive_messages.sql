SELECT msg_offset, logged_at::date AS log_day, category, train_id, dep_station, dep_time, dep_delay,
       arr_station, arr_time, arr_delay, measures, variations, dep_region, ingested_at
FROM topic
