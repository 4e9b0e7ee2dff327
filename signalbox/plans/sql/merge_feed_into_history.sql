WITH updates AS (
    SELECT * FROM valid_feed WHERE last_of_run AND train_id != ''
), merged AS (
    SELECT u.*, CASE WHEN row_id IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome
    FROM updates u LEFT JOIN history_runs USING (train_id, service_day)
    UNION ALL BY NAME
    SELECT *, 'kept' AS outcome FROM history_runs ANTI JOIN updates USING (train_id, service_day)
)
SELECT train_id, service_day, nullif(category, '') AS category,
       nullif(dep_station, '') AS dep_station, nullif(arr_station, '') AS arr_station,
       loose_dep AS dep_delay, loose_arr AS arr_delay, nullif(measures, '') AS measures, outcome
FROM merged
