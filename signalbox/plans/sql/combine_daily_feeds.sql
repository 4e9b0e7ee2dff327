SELECT strftime(polled_at, '%d_%m_%Y') AS day_key, category, train_id, dep_station, dep_time,
       dep_delay, arr_station, arr_time, arr_delay, measures, variations
FROM split_lines
QUALIFY polled_at = max(polled_at) OVER (PARTITION BY polled_at::date)
    AND field_count >= 10 AND train_id != 'numTreno'
