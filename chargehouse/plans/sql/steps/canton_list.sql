-- The 26 cantons with their warehouse name, their name in the vehicle statistics and their region.
SELECT * FROM (VALUES
    ('AG', 'Aargau', 'Aargau', 'Northwestern Switzerland'),
    ('AI', 'Appenzell Innerrhoden', 'Appenzell-Innerrhoden', 'Eastern Switzerland'),
    ('AR', 'Appenzell Ausserrhoden', 'Appenzell-Ausserrhoden', 'Eastern Switzerland'),
    ('BE', 'Bern', 'Bern', 'Espace Mitteland'),
    ('BL', 'Basel-Landschaft', 'Basel-Landschaft', 'Northwestern Switzerland'),
    ('BS', 'Basel-Stadt', 'Basel-Stadt', 'Northwestern Switzerland'),
    ('FR', 'Fribourg', 'Fribourg', 'Espace Mitteland'),
    ('GE', 'Geneva', 'Genève', 'Lake Geneva region'),
    ('GL', 'Glarus', 'Glarus', 'Eastern Switzerland'),
    ('GR', 'Graubünden', 'Graubünden', 'Eastern Switzerland'),
    ('JU', 'Jura', 'Jura', 'Espace Mitteland'),
    ('LU', 'Lucerne', 'Luzern', 'Central Switzerland'),
    ('NE', 'Neuchatel', 'Neuchâtel', 'Espace Mitteland'),
    ('NW', 'Nidwalden', 'Nidwalden', 'Central Switzerland'),
    ('OW', 'Obwalden', 'Obwalden', 'Central Switzerland'),
    ('SG', 'St. Gallen', 'Sankt Gallen', 'Eastern Switzerland'),
    ('SH', 'Schaffhausen', 'Schaffhausen', 'Eastern Switzerland'),
    ('SO', 'Solothurn', 'Solothurn', 'Espace Mitteland'),
    ('SZ', 'Schwyz', 'Schwyz', 'Central Switzerland'),
    ('TG', 'Thurgau', 'Thurgau', 'Eastern Switzerland'),
    ('TI', 'Ticino', 'Ticino', 'Ticino'),
    ('UR', 'Uri', 'Uri', 'Central Switzerland'),
    ('VD', 'Vaud', 'Vaud', 'Lake Geneva region'),
    ('VS', 'Valais', 'Valais', 'Lake Geneva region'),
    ('ZG', 'Zug', 'Zug', 'Central Switzerland'),
    ('ZH', 'Zurich', 'Zürich', 'Zurich')
) AS t (canton_abbreviation, canton_name, local_name, region_name)
