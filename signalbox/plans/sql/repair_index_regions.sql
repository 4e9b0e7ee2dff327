SELECT doc_id, dep_station, dep_region AS old_region, region_name AS new_region
FROM docs JOIN regions ON station = dep_station
WHERE region_name != dep_region
