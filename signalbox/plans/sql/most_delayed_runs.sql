SELECT row_number() OVER (ORDER BY arr_delay DESC, train_id, dep_time)::int AS place,
       doc_id, train_id, category, dep_station, arr_station, dep_time, arr_delay, prediction
FROM newest_docs
WHERE arr_delay IS NOT NULL
QUALIFY place <= 100
