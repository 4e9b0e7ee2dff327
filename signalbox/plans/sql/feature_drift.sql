WITH sides AS (
    SELECT false AS is_live, category, dep_station, arr_station,
           floor(dep_delay / 5)::bigint::varchar AS dep_delay
    FROM usable
    UNION ALL
    SELECT true, category, dep_station, arr_station, floor(dep_delay / 5)::bigint::varchar
    FROM scorable
), shares AS (
    SELECT field_name,
           count(*) FILTER (NOT is_live) / (SELECT nullif(count(*), 0) FROM usable) AS p,
           count(*) FILTER (is_live) / (SELECT nullif(count(*), 0) FROM scorable) AS q
    FROM (UNPIVOT sides ON COLUMNS(* EXCLUDE (is_live)) INTO NAME field_name VALUE bucket)
    GROUP BY field_name, bucket
)
SELECT field_name, count(*) FILTER (p > 0) AS history_buckets,
       count(*) FILTER (q > 0) AS live_buckets, sum(abs(p - q)) / 2 AS total_variation,
       sum(q * (p = 0)::int) AS unseen_share
FROM (SELECT unnest(['category', 'dep_station', 'arr_station', 'dep_delay']) AS field_name)
LEFT JOIN shares USING (field_name)
GROUP BY field_name
