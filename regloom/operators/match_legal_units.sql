-- Each feed unit with the ern its legal-unit link row points to.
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
SELECT u.ubrn, l.ern, l.ern IS NOT NULL AS matched FROM units u LEFT JOIN linked l USING (ubrn)
