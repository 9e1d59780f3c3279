WITH rest AS (
    SELECT * FROM export_sorted_status ORDER BY row_position DESC OFFSET 5
), sides AS (
    (SELECT 'head' AS side, * FROM rest ORDER BY row_position LIMIT 5)
    UNION ALL
    (SELECT 'tail', * FROM rest ORDER BY row_position DESC LIMIT 5)
)
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY row_position))::INT AS place,
       seq, evse_id, evse_status, stamp
FROM sides
