SELECT file_name, row_index,
       numbers[1] AS nr_measuring_point, try_cast(numbers[18] AS INT) AS annual_average
FROM csv_lines
WHERE dataset = 'traffic'
