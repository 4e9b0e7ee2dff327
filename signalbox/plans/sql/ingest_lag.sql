SELECT date_trunc('hour', logged_at) AS hour_start, count(*) AS messages, count(lag_ms) AS stamped,
       avg(lag_ms) AS mean_lag_ms, max(lag_ms) AS max_lag_ms,
       count(*) FILTER (lag_ms > 60000) AS slow
FROM (SELECT *, (epoch_us(logged_at) - epoch_us(ingested_at)) / 1000 AS lag_ms FROM topic)
GROUP BY hour_start
