WITH snapshots AS (
    SELECT polled_at, lag(polled_at) OVER (PARTITION BY polled_at::date ORDER BY polled_at) AS previous
    FROM (SELECT DISTINCT polled_at FROM split_lines)
), states AS (
    SELECT polled_at, train_id, service_day,
           [category, dep_station, dep_time, dep_delay, arr_station, arr_time, arr_delay, measures,
            variations] AS state
    FROM run_sightings
), earlier AS (
    SELECT s.polled_at, train_id, service_day, state AS old_state
    FROM snapshots s JOIN states ON states.polled_at = s.previous
), compared AS (
    SELECT * FROM states FULL JOIN earlier USING (polled_at, train_id, service_day)
)
SELECT polled_at, (epoch_us(polled_at) - epoch_us(previous)) // 1000000 AS gap_seconds,
       count(state) FILTER (old_state IS NULL) AS runs_added,
       count(old_state) FILTER (state IS NULL) AS runs_removed,
       count(*) FILTER (state != old_state) AS runs_changed,
       count(*) FILTER (state = old_state) AS runs_same
FROM snapshots LEFT JOIN compared USING (polled_at)
GROUP BY polled_at, previous
