SELECT row_id, cluster_id, distance,
       distance > 3 * sqrt(avg(distance * distance) OVER (PARTITION BY cluster_id)) AS is_outlier
FROM assigned
