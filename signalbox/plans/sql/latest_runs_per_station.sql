SELECT dep_station,
       row_number() OVER (PARTITION BY dep_station ORDER BY dep_time DESC, doc_id DESC)::int AS place,
       doc_id, train_id, arr_station, dep_time, arr_delay, prediction
FROM newest_docs
QUALIFY place <= 10
