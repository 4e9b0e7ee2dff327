SELECT d.category, count(*) AS runs, count(loose_arr) AS labelled,
       count(loose_arr) FILTER (d.arr_delay IS DISTINCT FROM loose_arr) AS revised,
       avg(prediction - loose_arr) AS bias, sqrt(avg(pow(prediction - loose_arr, 2))) AS rmse
FROM (FROM docs WHERE train_id != ''
      QUALIFY doc_id = min(doc_id) OVER (PARTITION BY train_id, service_day)) d
LEFT JOIN history_runs USING (train_id, service_day)
GROUP BY d.category
