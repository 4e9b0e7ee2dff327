SELECT category, least(greatest(5 * floor(delay / 5), -15), 120)::int AS bin_start,
       count(*) FILTER (kind = 'arr_delay') AS actual_count,
       count(*) FILTER (kind = 'prediction') AS predicted_count
FROM (UNPIVOT (FROM docs WHERE arr_delay IS NOT NULL)
      ON arr_delay, prediction INTO NAME kind VALUE delay)
GROUP BY ALL
