SELECT a.arr_station AS station, count(*) AS connections,
       count(*) FILTER ((epoch_us(d.dep_time) - epoch_us(a.arr_time)) / 60e6
                        + d.dep_delay - a.arr_delay < 5) AS missed,
       missed / connections AS missed_share
FROM newest_docs a
JOIN newest_docs d
  ON d.dep_station = a.arr_station
 AND d.dep_time BETWEEN a.arr_time + INTERVAL 5 MINUTE AND a.arr_time + INTERVAL 30 MINUTE
WHERE a.arr_delay IS NOT NULL AND a.arr_station != ''
GROUP BY a.arr_station
