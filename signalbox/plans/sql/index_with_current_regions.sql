SELECT docs.* REPLACE (coalesce(region_name, dep_region) AS dep_region)
FROM docs LEFT JOIN regions ON station = dep_station
