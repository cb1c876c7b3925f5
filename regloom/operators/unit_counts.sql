-- Enterprise rows, local-unit rows and distinct linked legal units.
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
SELECT 'ENT' AS unit_type, (SELECT count(*) FROM enterprise_register) AS units
UNION ALL SELECT 'LOU', (SELECT count(*) FROM local_unit_register)
UNION ALL SELECT 'LEU', (SELECT count(DISTINCT ubrn) FROM linked)
