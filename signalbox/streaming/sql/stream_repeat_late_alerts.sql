WITH late AS (
    SELECT DISTINCT train_id, departs FROM timely WHERE train_id != '' AND number_arr > 5
)
SELECT train_id, a.departs AS dep_time, b.departs AS previous_dep_time
FROM late a JOIN late b USING (train_id)
WHERE a.departs BETWEEN b.departs + INTERVAL 23 HOUR AND b.departs + INTERVAL 25 HOUR
