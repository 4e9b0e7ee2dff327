SELECT row_id, point[1] AS s_train_number, point[2] AS s_arr_delay, point[3] AS s_dep_delay,
       point[4] AS s_dep_station, point[5] AS s_arr_station
FROM points
