WITH daily AS (
    SELECT coalesce(region_name, 'unkown') AS dep_region, service_day, avg(loose_arr) AS mean_arr_delay
    FROM history LEFT JOIN regions ON station = dep_station
    WHERE service_day IS NOT NULL AND loose_arr IS NOT NULL
    GROUP BY ALL
)
SELECT d.*, CASE WHEN count(*) >= 14 THEN avg(b.mean_arr_delay) END AS baseline_mean,
       CASE WHEN count(*) >= 14 THEN stddev_samp(b.mean_arr_delay) END AS baseline_sd,
       coalesce(d.mean_arr_delay - baseline_mean > 3 * baseline_sd
                AND d.mean_arr_delay - baseline_mean > 1, false) AS disrupted
FROM daily d
LEFT JOIN daily b ON b.dep_region = d.dep_region AND d.service_day - b.service_day BETWEEN 1 AND 28
GROUP BY d.dep_region, d.service_day, d.mean_arr_delay
