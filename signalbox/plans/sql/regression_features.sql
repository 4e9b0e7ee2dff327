SELECT row_id, train_number::double AS train_number, dep_delay::double AS dep_delay,
       dep_station_index::double AS dep_station_index, arr_station_index::double AS arr_station_index,
       category_index::double AS category_index, arr_delay::double AS arr_delay
FROM encoded
