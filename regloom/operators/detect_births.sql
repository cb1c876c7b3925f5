-- Feed units not linked, or linked to an enterprise that is not registered.
WITH cur AS (
    SELECT row_key, qualifier, value FROM (
        SELECT row_key, qualifier, value,
               row_number() OVER (PARTITION BY row_key, qualifier ORDER BY ts DESC, value DESC) AS rn
        FROM link_cells)
    WHERE rn = 1 AND value <> ''
), linked AS (
    SELECT substr(row_key, 5) AS ubrn, value AS ern
    FROM cur WHERE starts_with(row_key, 'LEU~') AND qualifier = 'p_ENT'
), units AS (SELECT DISTINCT CAST(id AS VARCHAR) AS ubrn FROM unit_feed)
SELECT u.ubrn, l.ern, CASE WHEN l.ern IS NULL THEN 'unmatched' ELSE 'parent_missing' END AS reason
FROM units u LEFT JOIN linked l USING (ubrn)
WHERE l.ern IS NULL OR l.ern NOT IN (SELECT ern FROM enterprise_register WHERE ern IS NOT NULL)
