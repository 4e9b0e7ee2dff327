SELECT column_name, count(c.column_name) - count(cell) AS missing,
       count(DISTINCT cell) AS distinct_values, count(strict_value) AS strict_integers,
       count(loose_value) AS loose_integers, count(number_value) AS numbers,
       count(time_value) AS feed_times, coalesce(max(length(cell)), 0)::int AS max_length,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN count(cell) = strict_integers THEN 'int'
            WHEN count(cell) = numbers THEN 'double'
            ELSE 'string' END AS inferred_type
FROM (SELECT column_name FROM (DESCRIBE run_history) WHERE column_name != 'row_id')
LEFT JOIN history_cells c USING (column_name)
GROUP BY column_name
