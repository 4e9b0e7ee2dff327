SELECT train_id, dep_time, msg_offset, arr_delay, prediction
FROM scored_topic
WHERE is_newest
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY train_id, dep_time)
