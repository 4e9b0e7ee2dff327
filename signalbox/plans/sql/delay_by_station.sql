SELECT station, coalesce(departures, 0) AS departures, mean_dep_delay, max_dep_delay,
       coalesce(arrivals, 0) AS arrivals, mean_arr_delay, max_arr_delay
FROM (SELECT dep_station AS station, count(*) AS departures, avg(dep_delay) AS mean_dep_delay,
             max(dep_delay) AS max_dep_delay
      FROM docs GROUP BY ALL)
FULL JOIN (SELECT arr_station AS station, count(*) AS arrivals, avg(arr_delay) AS mean_arr_delay,
                  max(arr_delay) AS max_arr_delay
           FROM docs GROUP BY ALL) USING (station)
