SELECT search_name, panel,
       CASE panel WHEN 'region' THEN dep_region WHEN 'category' THEN category
                  ELSE if(departs IS NULL, 'undated', dep_time[:13]) END AS bucket,
       count(*) AS documents, count(arr_delay) AS measured, avg(arr_delay) AS mean_arr_delay,
       avg(prediction) AS mean_prediction
FROM scored_topic, unnest(['all', 'late_start']) AS s(search_name),
     unnest(['region', 'category', 'hour']) AS p(panel)
WHERE is_newest AND (search_name = 'all' OR dep_delay > 5)
GROUP BY ALL
