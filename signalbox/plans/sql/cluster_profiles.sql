SELECT cluster_id, count(row_id) AS cluster_size, avg(dep_delay) AS mean_dep_delay,
       avg(arr_delay) AS mean_arr_delay,
       first(dep_station ORDER BY origin_runs DESC, dep_station) AS top_dep_station,
       coalesce(sum(distance * distance), 0) AS squared_error
FROM saved_centres
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY cluster_id, dep_station) AS origin_runs
           FROM assigned) USING (cluster_id)
GROUP BY cluster_id
