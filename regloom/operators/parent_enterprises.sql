-- Registered erns named as parent by a linked legal unit or by a local unit.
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
SELECT DISTINCT ern, 'legal_unit' AS named_by FROM linked WHERE ern IN (SELECT ern FROM erns)
UNION ALL
SELECT DISTINCT ern, 'local_unit' FROM local_unit_register WHERE ern IN (SELECT ern FROM erns)
