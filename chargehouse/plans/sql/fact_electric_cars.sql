SELECT row_index AS id, vehicle_group, year_of_first_registration, fuel, count_2021,
       canton_abbreviation
FROM electric_cars
LEFT JOIN canton_list ON canton = local_name
WHERE canton IS NULL OR canton NOT IN ('Switzerland', 'Confederation')
