SELECT grain, group_value, count(*) AS measured, avg(miss) AS bias, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse
FROM (UNPIVOT (SELECT category, dep_region AS region, service_day::varchar AS day, '*' AS total,
                      prediction - arr_delay AS miss
               FROM docs WHERE arr_delay IS NOT NULL)
      ON COLUMNS(* EXCLUDE (miss)) INTO NAME grain VALUE group_value)
GROUP BY ALL
