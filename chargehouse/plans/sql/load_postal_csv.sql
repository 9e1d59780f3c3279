SELECT try_cast(numbers[list_position(header, 'postleitzahl')] AS INT) AS postleitzahl,
       fields[list_position(header, 'kanton')] AS kanton
FROM csv_lines
WHERE dataset = 'postal'
