WITH fitted AS (
    SELECT dep_station, arr_station,
           CASE WHEN min(dep_delay) = max(dep_delay) THEN 1 ELSE regr_slope(arr_delay, dep_delay) END
               AS slope,
           avg(arr_delay) - slope * avg(dep_delay) AS intercept
    FROM usable
    GROUP BY dep_station, arr_station
), with_error AS (
    SELECT dep_station, arr_station, count(*) AS row_count, intercept, slope,
           sqrt(avg(pow(arr_delay - intercept - slope * dep_delay, 2))) AS rmse
    FROM usable JOIN fitted USING (dep_station, arr_station)
    GROUP BY ALL
)
SELECT * REPLACE (if(abs(intercept) < 0.0001, 0, intercept) AS intercept,
                  if(abs(slope) < 0.0001, 0, slope) AS slope,
                  if(rmse < 0.0001, 0, rmse) AS rmse)
FROM with_error
