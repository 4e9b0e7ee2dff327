SELECT dep_region, isodow(service_day)::int AS day_of_week,
       hour(dep_time + INTERVAL 2 HOUR)::int AS local_hour, count(*) AS documents,
       count(arr_delay) AS measured, avg(arr_delay) AS mean_arr_delay,
       count(*) FILTER (arr_delay > 5) / nullif(count(arr_delay), 0) AS late_share
FROM docs
GROUP BY ALL
