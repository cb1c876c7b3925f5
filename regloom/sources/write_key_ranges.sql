-- Current link cells with their key range: the number of split keys
-- ('ENT~', 'LEU~', 'LOU~', 'PAYE~', 'REU~', 'VAT~') at or below the row key.
WITH cur AS (
    SELECT row_key, qualifier, value FROM (
        SELECT row_key, qualifier, value,
               row_number() OVER (PARTITION BY row_key, qualifier ORDER BY ts DESC, value DESC) AS rn
        FROM link_cells)
    WHERE rn = 1 AND value <> ''
)
SELECT CAST((row_key >= 'ENT~')::INT + (row_key >= 'LEU~')::INT + (row_key >= 'LOU~')::INT
            + (row_key >= 'PAYE~')::INT + (row_key >= 'REU~')::INT + (row_key >= 'VAT~')::INT
            AS INTEGER) AS bucket,
       row_key, qualifier, value
FROM cur
