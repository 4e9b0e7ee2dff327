WITH journeys AS (
    SELECT dep_region, dep_time + to_minutes(trunc(dep_delay)::bigint) AS starts,
           arr_time + to_minutes(trunc(coalesce(arr_delay, dep_delay))::bigint) AS ends
    FROM newest_docs
    WHERE ends > starts
), loads AS (
    SELECT s.dep_region, s.starts, count(*) AS trains
    FROM (SELECT DISTINCT dep_region, starts FROM journeys) s
    JOIN journeys j ON j.dep_region = s.dep_region AND j.starts <= s.starts AND s.starts < j.ends
    GROUP BY ALL
)
SELECT dep_region, starts::date AS utc_day, max(trains) AS peak_trains,
       first(starts ORDER BY trains DESC, starts) AS peak_at
FROM loads
GROUP BY ALL
