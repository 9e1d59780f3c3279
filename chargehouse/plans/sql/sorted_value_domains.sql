WITH domains (table_name, column_name, value_text, year) AS (
    SELECT 'power_plants', 'beginning_of_operation', beginning_of_operation::VARCHAR,
           beginning_of_operation
    FROM power_plants
    UNION SELECT 'power_plants', 'main_category', main_category, NULL FROM power_plants
    UNION SELECT 'power_plants', 'sub_category', sub_category, NULL FROM power_plants
    UNION SELECT 'counter_sites', 'street', street, NULL FROM counter_sites
    UNION SELECT 'counter_sites', 'canton', canton, NULL FROM counter_sites
)
SELECT table_name, column_name, value_text, (row_number() OVER (
    PARTITION BY table_name, column_name ORDER BY year, value_text
))::INT AS sort_position
FROM domains
WHERE value_text IS NOT NULL
