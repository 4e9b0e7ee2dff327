SELECT dep_region, date_trunc('hour', departs) AS hour_start, count(*) AS messages,
       count(number_arr) AS measured, avg(number_arr) AS mean_arr_delay,
       max(number_arr) AS max_arr_delay
FROM timely
WHERE dep_region IS NOT NULL
GROUP BY ALL
