SELECT file_name, row_index,
       fields[list_position(header, 'Canton')] AS canton,
       fields[list_position(header, 'Vehicle group / type')] AS vehicle_group,
       fields[list_position(header, 'Year of first registration')] AS year_of_first_registration,
       fields[list_position(header, 'Fuel')] AS fuel,
       try_cast(numbers[list_position(header, '2021')] AS INT) AS count_2021
FROM csv_lines
WHERE dataset = 'cars'
