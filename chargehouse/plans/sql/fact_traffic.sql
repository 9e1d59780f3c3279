SELECT row_index AS nr, nr_measuring_point, annual_average
FROM traffic_counts
WHERE nr_measuring_point IS NULL OR nr_measuring_point NOT IN (546, 642, 720, 796)
