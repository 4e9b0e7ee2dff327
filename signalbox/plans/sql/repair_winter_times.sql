-- A stored time is right exactly when summer time was in force at that instant.
WITH seasons AS (
    SELECT *,
           timezone('Europe/Rome', timezone('UTC', dep_time)) != dep_time + INTERVAL 2 HOUR
               AS dep_winter,
           timezone('Europe/Rome', timezone('UTC', arr_time)) != arr_time + INTERVAL 2 HOUR
               AS arr_winter
    FROM docs
)
SELECT doc_id, dep_time + to_hours(dep_winter::int) AS dep_time,
       arr_time + to_hours(arr_winter::int) AS arr_time, dep_winter OR arr_winter AS corrected
FROM seasons
