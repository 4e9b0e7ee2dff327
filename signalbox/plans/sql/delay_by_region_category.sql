SELECT ['both', 'region', 'category', 'total'][grouping(dep_region, category) + 1] AS grain,
       coalesce(dep_region, '*') AS dep_region, coalesce(category, '*') AS category,
       count(*) AS documents, count(arr_delay) AS measured, avg(arr_delay) AS mean_arr_delay,
       max(arr_delay) AS max_arr_delay, avg(prediction) AS mean_prediction
FROM docs
GROUP BY CUBE (docs.dep_region, docs.category)
