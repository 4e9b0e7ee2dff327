SELECT field_name, label_text,
       row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, label_text)::int - 1
           AS label_index,
       count(*) AS frequency
FROM (UNPIVOT usable ON dep_station, arr_station, category INTO NAME field_name VALUE label_text)
GROUP BY field_name, label_text
