-- Units their enterprise does not list, or whose own row does not point back.
WITH cur AS (
    -- current version of each link cell; '' means absent
    SELECT row_key, qualifier, value FROM (
        SELECT row_key, qualifier, value,
               row_number() OVER (PARTITION BY row_key, qualifier ORDER BY ts DESC, value DESC) AS rn
        FROM link_cells)
    WHERE rn = 1 AND value <> ''
), linked AS (
    SELECT row_key, substr(row_key, 5) AS ubrn, value AS ern
    FROM cur WHERE starts_with(row_key, 'LEU~') AND qualifier = 'p_ENT'
), erns AS (
    SELECT DISTINCT ern FROM enterprise_register
), units AS (
    SELECT DISTINCT 'LEU' AS unit_type, ubrn AS unit_id, reverse(split_part(row_key, '~', 1)) AS ern
    FROM legal_unit_register
    UNION SELECT 'REU', rurn, ern FROM reporting_unit_register
    UNION SELECT 'LOU', lurn, ern FROM local_unit_register
), listed AS (
    SELECT substr(row_key, 5) AS ern, substr(qualifier, 3) AS unit_id, value AS unit_type FROM cur
    WHERE starts_with(row_key, 'ENT~') AND starts_with(qualifier, 'c_')
), pointing AS (
    SELECT split_part(row_key, '~', 1) AS unit_type, substr(row_key, strpos(row_key, '~') + 1) AS unit_id,
           value AS ern
    FROM cur WHERE qualifier = 'p_ENT'
)
SELECT u.*, 'not_listed' AS fault FROM units u
WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.ern = u.ern AND l.unit_id = u.unit_id AND l.unit_type = u.unit_type)
UNION ALL
SELECT u.*, 'no_pointer' FROM units u
WHERE NOT EXISTS (SELECT 1 FROM pointing p WHERE p.ern = u.ern AND p.unit_id = u.unit_id AND p.unit_type = u.unit_type)
