SELECT s.polled_at, count(*) AS line_count, count(v.line_id) AS valid_lines,
       count(DISTINCT v.train_id) AS trains, count(*) FILTER (first_of_train) AS new_trains,
       (sum(new_trains) OVER (ORDER BY s.polled_at))::bigint AS seen_trains
FROM split_lines s LEFT JOIN valid_feed v ON s.line_id = v.line_id
GROUP BY s.polled_at
