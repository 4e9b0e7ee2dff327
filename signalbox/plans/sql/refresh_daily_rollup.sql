SELECT service_day, dep_region, category, count(*) AS runs, count(arr_delay) AS measured,
       sum(arr_delay) AS total_delay, max(arr_delay) AS max_arr_delay
FROM newest_docs
GROUP BY ALL
