SELECT * FROM plants_without_nan WHERE beginning_of_operation <= 1920
