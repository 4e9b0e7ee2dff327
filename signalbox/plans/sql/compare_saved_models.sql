WITH compared AS (
    SELECT a.model_id AS model_a, b.model_id AS model_b, abs(a.prediction - b.prediction) AS gap,
           a.prediction - a.arr_delay AS miss_a, b.prediction - b.arr_delay AS miss_b
    FROM scored_history a JOIN scored_history b USING (row_id)
    WHERE a.arr_delay IS NOT NULL
)
SELECT model_a, model_b, count(gap) AS row_count, count(*) FILTER (gap > 1e-6) AS mismatches,
       coalesce(avg(gap) FILTER (gap > 1e-6), 0) AS mean_gap,
       coalesce(max(gap) FILTER (gap > 1e-6), 0) AS max_gap,
       sqrt(avg(miss_a * miss_a)) AS rmse_a, sqrt(avg(miss_b * miss_b)) AS rmse_b
FROM (SELECT a.model_id AS model_a, b.model_id AS model_b
      FROM delay_models a JOIN delay_models b ON a.model_id <= b.model_id)
LEFT JOIN compared USING (model_a, model_b)
GROUP BY ALL
