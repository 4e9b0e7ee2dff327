WITH marked AS (
    SELECT *, [dep_delay, arr_delay, measures] IS DISTINCT FROM lag([dep_delay, arr_delay, measures])
                  OVER (PARTITION BY train_id, service_day ORDER BY polled_at) AS starts
    FROM run_sightings
), numbered AS (
    SELECT *, count(*) FILTER (starts)
                  OVER (PARTITION BY train_id, service_day ORDER BY polled_at)::int AS version_no
    FROM marked
)
SELECT train_id, service_day, version_no, dep_delay, arr_delay, measures,
       min(polled_at) AS valid_from,
       lead(min(polled_at)) OVER (PARTITION BY train_id, service_day ORDER BY version_no) AS valid_to,
       count(*) AS sightings
FROM numbered
GROUP BY train_id, service_day, version_no, dep_delay, arr_delay, measures
