SELECT xtf_id, post_code, canton, sub_category,
       NOT EXISTS (FROM dim_postal_codes WHERE postal_code = post_code) AS unknown_postal_code,
       NOT EXISTS (FROM dim_energy_categories WHERE name_sub_category = sub_category)
           AS unknown_category
FROM power_plants
WHERE unknown_postal_code OR unknown_category
