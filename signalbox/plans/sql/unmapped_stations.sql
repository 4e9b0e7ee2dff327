WITH unmapped AS (
    SELECT station, count(*) FILTER (side = 'dep_station') AS departures,
           count(*) FILTER (side = 'arr_station') AS arrivals
    FROM (UNPIVOT run_history ON dep_station, arr_station INTO NAME side VALUE station)
    WHERE station != '' AND station NOT IN (SELECT station FROM regions)
    GROUP BY station
), nearest AS (
    SELECT u.station, r.station AS suggested_station, region_name AS suggested_region,
           levenshtein(upper(regexp_replace(u.station, '[^A-Za-z0-9]', '', 'g')),
                       upper(regexp_replace(r.station, '[^A-Za-z0-9]', '', 'g')))::int AS edits
    FROM unmapped u, regions r
    WHERE edits <= 2
    QUALIFY row_number() OVER (PARTITION BY u.station ORDER BY edits, r.station) = 1
)
SELECT * FROM unmapped LEFT JOIN nearest USING (station)
