SELECT dep_station, arr_station, count(*) AS late_rows, (sum(count(*)) OVER ())::bigint AS total_late
FROM history
WHERE dep_station != '' AND arr_station != '' AND loose_arr > 5
GROUP BY dep_station, arr_station
QUALIFY late_rows * 500 >= total_late
