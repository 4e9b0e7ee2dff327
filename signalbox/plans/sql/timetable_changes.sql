WITH daily AS (
    SELECT train_id, service_day, strftime(dep_clock, '%H:%M') AS departure FROM history_runs
), stretches AS (
    SELECT *, row_number() OVER (PARTITION BY train_id ORDER BY service_day)
              - row_number() OVER (PARTITION BY train_id, departure ORDER BY service_day) AS stretch
    FROM daily
), lasting AS (
    SELECT train_id, departure, min(service_day) AS first_day
    FROM stretches GROUP BY train_id, departure, stretch HAVING count(*) >= 3
)
SELECT train_id, first_day,
       lag(departure) OVER (PARTITION BY train_id ORDER BY first_day) AS old_departure,
       departure AS new_departure,
       ((date_diff('minute', old_departure::time, departure::time) + 2160) % 1440 - 720)::int
           AS moved_minutes
FROM lasting
QUALIFY old_departure != new_departure
