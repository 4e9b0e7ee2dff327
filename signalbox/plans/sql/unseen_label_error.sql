SELECT 3 - (SELECT count(*) FROM model_labels l
            WHERE l.model_id = s.model_id
              AND label_text = CASE field_name WHEN 'dep_station' THEN dep_station
                                               WHEN 'arr_station' THEN arr_station
                                               WHEN 'category' THEN category END)::int AS unseen_count,
       count(*) AS messages, count(arr_delay) AS measured, avg(prediction - arr_delay) AS bias,
       sqrt(avg(pow(prediction - arr_delay, 2))) AS rmse,
       sqrt(avg(pow(dep_delay - arr_delay, 2))) AS baseline_rmse
FROM scored_topic s
WHERE is_newest
GROUP BY unseen_count
