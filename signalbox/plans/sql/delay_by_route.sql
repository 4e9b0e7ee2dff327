SELECT dep_station, arr_station, count(*) AS documents, count(DISTINCT train_id) AS trains,
       count(arr_delay) AS measured, avg(arr_delay) AS mean_arr_delay,
       list(arr_delay ORDER BY arr_delay NULLS LAST)[(measured * 50 + 99) // 100] AS median_arr_delay,
       list(arr_delay ORDER BY arr_delay NULLS LAST)[(measured * 90 + 99) // 100] AS p90_arr_delay,
       max(arr_delay) AS max_arr_delay, avg(arr_delay - dep_delay) AS mean_added_delay
FROM docs
GROUP BY dep_station, arr_station
