-- The seven integrity totals.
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
)
SELECT 'enterprises' AS metric, (SELECT count(*) FROM enterprise_register) AS total
UNION ALL SELECT 'local_units', (SELECT count(*) FROM local_unit_register)
UNION ALL SELECT 'linked_legal_units', (SELECT count(DISTINCT ubrn) FROM linked)
UNION ALL SELECT 'broken_keys', (SELECT count(*) FROM enterprise_register
                                 WHERE reverse(split_part(row_key, '~', 1)) IS DISTINCT FROM ern)
UNION ALL SELECT 'childless_enterprises', (
    SELECT count(*) FROM erns
    WHERE ern NOT IN (SELECT ern FROM linked WHERE ern IS NOT NULL)
      AND ern NOT IN (SELECT ern FROM local_unit_register WHERE ern IS NOT NULL))
UNION ALL SELECT 'orphan_legal_units', (
    SELECT count(*) FROM linked WHERE ern NOT IN (SELECT ern FROM erns WHERE ern IS NOT NULL))
UNION ALL SELECT 'orphan_local_units', (
    SELECT count(*) FROM local_unit_register
    WHERE ern NOT IN (SELECT ern FROM erns WHERE ern IS NOT NULL))
