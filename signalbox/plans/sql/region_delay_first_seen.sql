SELECT dep_region, count(*) AS trains, count(number_arr) AS measured,
       avg(number_arr) AS mean_arr_delay
FROM feed_events
WHERE first_of_train
GROUP BY dep_region
