SELECT dep_region,
       row_number() OVER (PARTITION BY dep_region ORDER BY round(lost_minutes, 9) DESC, train_id)::int
           AS place,
       train_id, measured, late_runs, lost_minutes
FROM (SELECT dep_region, train_id, count(*) AS measured, count(*) FILTER (arr_delay > 5) AS late_runs,
             coalesce(sum(arr_delay) FILTER (arr_delay > 0), 0) AS lost_minutes
      FROM newest_docs
      WHERE arr_delay IS NOT NULL
      GROUP BY ALL)
QUALIFY place <= 10
