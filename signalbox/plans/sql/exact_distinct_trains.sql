SELECT dep_region, time_span, count(*) AS documents, count(DISTINCT train_id) AS trains,
       count(DISTINCT (dep_station, arr_station)) AS routes
FROM (SELECT *, unnest([service_day::varchar, strftime(service_day, '%Y-%m'), '*']) AS time_span
      FROM docs)
GROUP BY ALL
