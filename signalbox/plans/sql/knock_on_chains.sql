WITH RECURSIVE causes AS (
    SELECT r.doc_id, i.doc_id AS cause_doc_id
    FROM newest_docs r
    JOIN newest_docs i
      ON i.dep_station = r.arr_station AND i.arr_station = r.dep_station AND i.dep_time < r.dep_time
     AND r.dep_time BETWEEN i.arr_time + INTERVAL 1 MINUTE AND i.arr_time + INTERVAL 60 MINUTE
    QUALIFY row_number() OVER (PARTITION BY r.doc_id ORDER BY i.arr_time DESC, i.doc_id DESC) = 1
        AND r.dep_delay > 5 AND i.arr_delay > 5
), walks AS (
    SELECT doc_id, cause_doc_id, cause_doc_id AS root_doc_id, 1 AS hops FROM causes
    UNION ALL
    SELECT w.doc_id, w.cause_doc_id, c.cause_doc_id, hops + 1
    FROM walks w JOIN causes c ON c.doc_id = w.root_doc_id
)
SELECT *, count(*) OVER (PARTITION BY root_doc_id) AS root_affected
FROM walks
WHERE root_doc_id NOT IN (SELECT doc_id FROM causes)
