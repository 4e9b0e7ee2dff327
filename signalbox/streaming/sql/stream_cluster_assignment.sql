WITH live AS (
    SELECT msg_offset, list_transform(
               [loose_train, loose_arr, loose_dep,
                coalesce(dep_station_index, (SELECT count(DISTINCT dep_station) FROM clusterable)),
                coalesce(arr_station_index, (SELECT count(DISTINCT arr_station) FROM clusterable))],
               lambda x, i: CASE WHEN sd[i] > 0 THEN x / sd[i] ELSE 0 END) AS point
    FROM topic
    LEFT JOIN (SELECT DISTINCT dep_station, dep_station_index FROM ranked_clusterable)
        USING (dep_station)
    LEFT JOIN (SELECT DISTINCT arr_station, arr_station_index FROM ranked_clusterable)
        USING (arr_station), divisors
    WHERE dep_station != '' AND arr_station != ''
      AND loose_train IS NOT NULL AND loose_dep IS NOT NULL AND loose_arr IS NOT NULL
)
SELECT msg_offset, cluster_id, list_distance(point, centre) AS distance
FROM live, centres
QUALIFY row_number() OVER (PARTITION BY msg_offset ORDER BY distance, cluster_id) = 1
