SELECT DISTINCT ON (dep_region, service_day)
       dep_region, service_day,
       count(*) OVER one_day AS measured, avg(arr_delay) OVER one_day AS mean_arr_delay,
       count(*) OVER one_week AS measured_7d, avg(arr_delay) OVER one_week AS mean_7d
FROM docs
WHERE arr_delay IS NOT NULL
WINDOW one_day AS (PARTITION BY dep_region, service_day),
       one_week AS (PARTITION BY dep_region ORDER BY service_day
                    RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
