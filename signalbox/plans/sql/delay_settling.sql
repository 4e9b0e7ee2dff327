SELECT least(greatest(floor((epoch_us(s.polled_at) - epoch_us(timezone('Europe/Rome', s.arr_clock)))
                            / 3600e6), -3), 6)::int AS hours_after,
       count(*) AS sightings, count(number_arr) AS measured,
       count(*) FILTER (number_arr = last_delay) / count(*) AS settled_share,
       avg(abs(number_arr - last_delay)) AS mean_revision
FROM run_sightings s
JOIN (SELECT train_id, service_day, last(number_arr ORDER BY polled_at) AS last_delay
      FROM run_sightings GROUP BY ALL) USING (train_id, service_day)
WHERE last_delay IS NOT NULL
GROUP BY hours_after
