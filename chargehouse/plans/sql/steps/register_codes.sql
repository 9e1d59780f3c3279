-- Register rows with their postal code as a number, where it is one.
SELECT *,
       CASE WHEN regexp_full_match(postal_code, ' *[0-9]+ *') THEN try_cast(postal_code AS INT) END
           AS code
FROM evse_register
