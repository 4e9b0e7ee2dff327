SELECT date_trunc('hour', dep_time) AS hour_start, count(*) AS documents,
       count(arr_delay) AS measured, avg(dep_delay) AS mean_dep_delay,
       avg(arr_delay) AS mean_arr_delay, max(arr_delay) AS max_arr_delay,
       avg(prediction) AS mean_prediction
FROM docs
GROUP BY hour_start
