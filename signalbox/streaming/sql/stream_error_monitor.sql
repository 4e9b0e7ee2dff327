SELECT logged_at::date AS log_day, category, count(*) AS scored, count(arr_delay) AS measured,
       avg(prediction - arr_delay) AS bias, sqrt(avg(pow(prediction - arr_delay, 2))) AS rmse
FROM scored_topic
WHERE is_newest
GROUP BY ALL
