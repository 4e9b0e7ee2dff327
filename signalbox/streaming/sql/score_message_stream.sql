SELECT msg_offset, category, dep_region, train_number, dep_station, dep_delay, arr_station,
       arr_delay, prediction, dep_time, arr_time, train_id
FROM scored_topic
WHERE is_newest
