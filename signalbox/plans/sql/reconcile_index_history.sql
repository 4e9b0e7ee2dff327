SELECT service_day, count(row_id) FILTER (doc_id IS NOT NULL) AS in_both,
       count(*) FILTER (doc_id IS NULL) AS history_only,
       count(*) FILTER (row_id IS NULL) AS index_only,
       in_both / nullif(count(row_id), 0) AS coverage
FROM history_runs
FULL JOIN (SELECT train_id, service_day, min(doc_id) AS doc_id
           FROM docs WHERE train_id != '' GROUP BY ALL) USING (train_id, service_day)
GROUP BY service_day
