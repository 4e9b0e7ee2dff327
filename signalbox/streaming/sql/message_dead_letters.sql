WITH gaps AS (
    SELECT msg_offset, string_agg(field, ',' ORDER BY field) AS missing_fields
    FROM decoded UNPIVOT INCLUDE NULLS (content FOR field IN (
        category, train_id, dep_station, dep_time, dep_delay, arr_station, arr_time, arr_delay,
        dep_region))
    WHERE content IS NULL AND NOT malformed
    GROUP BY msg_offset
)
SELECT msg_offset,
       CASE WHEN malformed THEN 'malformed'
            WHEN NOT has_core_fields THEN 'missing_field'
            WHEN loose_train IS NULL THEN 'bad_train_id'
            WHEN loose_dep IS NULL THEN 'bad_dep_delay' END AS reason,
       missing_fields
FROM topic LEFT JOIN gaps USING (msg_offset)
WHERE reason IS NOT NULL
