-- Current link cells that cannot be read as links.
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
SELECT row_key, qualifier, value, problem FROM (
    SELECT row_key, qualifier, value,
           CASE WHEN split_part(row_key, '~', 1) NOT IN ('ENT','LEU','REU','LOU','CH','VAT','PAYE')
                THEN 'bad_key'
                WHEN starts_with(qualifier, 'c_') THEN
                     CASE WHEN value NOT IN ('ENT','LEU','REU','LOU','CH','VAT','PAYE') THEN 'bad_child' END
                WHEN starts_with(qualifier, 'p_') THEN
                     CASE WHEN substr(qualifier, 3) NOT IN ('ENT','LEU','REU','LOU','CH','VAT','PAYE') THEN 'bad_parent' END
                ELSE 'bad_qualifier' END AS problem
    FROM cur)
WHERE problem IS NOT NULL
