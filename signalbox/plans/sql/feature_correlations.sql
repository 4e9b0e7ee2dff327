WITH variables AS (
    SELECT unnest(['train_number', 'dep_delay', 'dep_station', 'arr_station', 'category',
                   'arr_delay']) AS name,
           unnest(range(1, 7)) AS place
), vectors AS (
    SELECT [train_number, dep_delay, dep_station_index, arr_station_index, category_index,
            arr_delay] AS v
    FROM encoded
)
SELECT a.name AS variable_a, b.name AS variable_b,
       nullif(corr(v[a.place], v[b.place]), 'NaN') AS correlation, count(v) AS row_count
FROM variables a JOIN variables b ON a.name < b.name LEFT JOIN vectors ON true
GROUP BY ALL
