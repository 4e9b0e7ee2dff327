SELECT train_id, dep_time, n.doc_id, n.arr_delay, n.prediction, count(*) AS copies,
       bool_or(d.arr_delay IS DISTINCT FROM n.arr_delay) AS revised
FROM newest_docs n JOIN docs d USING (train_id, dep_time)
GROUP BY ALL
