WITH RECURSIVE stations AS (
    SELECT station, count(*) AS mentions,
           upper(regexp_replace(station, '[^A-Za-z0-9]', '', 'g')) AS folded
    FROM (SELECT unnest([dep_station, arr_station]) AS station FROM run_history)
    WHERE station != ''
    GROUP BY station
), links AS (
    SELECT a.station AS one, b.station AS other
    FROM stations a, stations b
    WHERE (a.folded = b.folded AND a.folded != '')
       OR (least(length(a.folded), length(b.folded)) >= 8 AND levenshtein(a.folded, b.folded) = 1)
), chained AS (
    SELECT station, station AS member FROM stations
    UNION
    SELECT station, other FROM chained JOIN links ON one = member
)
SELECT s.station, s.mentions, first(m.station ORDER BY m.mentions DESC, m.station) AS main_name,
       count(*) AS spellings
FROM stations s JOIN chained c USING (station) JOIN stations m ON m.station = c.member
GROUP BY s.station, s.mentions
