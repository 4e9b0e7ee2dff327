WITH hits AS (
    SELECT 'hub_late' AS search_name, * FROM docs
    WHERE (dep_station ILIKE '%zuvarella%' OR arr_station ILIKE '%zuvarella%')
      AND arr_delay BETWEEN 15 AND 120 AND date_trunc('month', dep_time) = DATE '2024-10-01'
    UNION ALL
    SELECT 'regional_start', * FROM docs
    WHERE dep_region IN ('Zuvaria', 'Kraldonia', 'Dorzania') AND category IN ('RL', 'RX')
      AND dep_delay >= 10
    UNION ALL
    SELECT 'one_train', * FROM docs WHERE train_id = '80003'
)
SELECT search_name, doc_id, train_id, category, dep_region, dep_station, arr_station, dep_time,
       dep_delay, arr_delay, prediction
FROM hits
