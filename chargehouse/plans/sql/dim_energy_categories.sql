SELECT id_sub_category, name_sub_category, id_main_category, name_main_category,
       count(sub_category) AS n_plant_rows
FROM (VALUES
    (1, 'Biomass', 4, 'Other renewable energies'),
    (2, 'Crude oil', 1, 'Fossil fuel'),
    (3, 'Hydroelectric power', 2, 'Hydroelectric power'),
    (4, 'Natural gas', 1, 'Fossil fuel'),
    (5, 'Nuclear energy', 3, 'Nuclear energy'),
    (6, 'Photovoltaic', 4, 'Other renewable energies'),
    (7, 'Waste', 4, 'Other renewable energies'),
    (8, 'Wind energy', 4, 'Other renewable energies')
) AS t (id_sub_category, name_sub_category, id_main_category, name_main_category)
LEFT JOIN power_plants ON sub_category = name_sub_category
GROUP BY ALL
