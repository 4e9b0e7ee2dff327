WITH gaps AS (
    SELECT dep_station, departs, loose_dep,
           departs - lag(departs) OVER (PARTITION BY dep_station ORDER BY departs) AS gap
    FROM timely
    WHERE dep_station != '' AND loose_dep > 15
)
SELECT dep_station, min(departs) AS first_dep, max(departs) AS last_dep, count(*) AS messages,
       max(loose_dep) AS max_dep_delay
FROM (SELECT *, count(*) FILTER (gap > INTERVAL 60 MINUTE)
                    OVER (PARTITION BY dep_station ORDER BY departs) AS episode
      FROM gaps)
GROUP BY dep_station, episode
