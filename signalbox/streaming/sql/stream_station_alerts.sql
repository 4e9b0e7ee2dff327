SELECT dep_station, date_trunc('hour', departs) - to_hours(hours_back) AS window_start,
       count(DISTINCT train_id) AS trains,
       count(DISTINCT train_id) FILTER (loose_dep > 5) AS late_trains
FROM (SELECT *, unnest([0, 1, 2]) AS hours_back FROM timely)
WHERE train_id != '' AND dep_station != '' AND loose_dep IS NOT NULL
GROUP BY dep_station, window_start
HAVING trains >= 2 AND 2 * late_trains >= trains
