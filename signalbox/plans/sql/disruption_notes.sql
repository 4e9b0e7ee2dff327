SELECT term, count(*) AS mentions, count(*) FILTER (is_cancelled) AS cancelled,
       avg(loose_arr) AS mean_arr_delay
FROM (SELECT DISTINCT row_id, is_cancelled, loose_arr,
             unnest(regexp_extract_all(lower(variations), '\pL+')) AS term
      FROM history)
WHERE length(term) >= 3
GROUP BY term
