SELECT r.doc_id, i.doc_id AS inbound_doc_id,
       (epoch_us(r.dep_time) - epoch_us(i.arr_time)) / 60e6 AS turnaround,
       CASE WHEN i.arr_delay IS NOT NULL
            THEN greatest(least(r.dep_delay, i.arr_delay - turnaround), 0) END AS inherited_delay
FROM newest_docs r
LEFT JOIN newest_docs i
  ON i.dep_station = r.arr_station AND i.arr_station = r.dep_station AND i.dep_time < r.dep_time
 AND r.dep_time BETWEEN i.arr_time + INTERVAL 1 MINUTE AND i.arr_time + INTERVAL 60 MINUTE
QUALIFY row_number() OVER (PARTITION BY r.doc_id ORDER BY i.arr_time DESC, i.doc_id DESC) = 1
