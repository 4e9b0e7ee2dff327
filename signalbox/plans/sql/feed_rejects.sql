SELECT line_id, polled_at, line,
       CASE WHEN field_count < 10 THEN 'too_few_fields'
            WHEN dep_clock IS NULL THEN 'bad_dep_time'
            WHEN arr_clock IS NULL THEN 'bad_arr_time' END AS reason
FROM timed_lines
WHERE reason IS NOT NULL
