-- One row per legal-unit link row: parent, largest company id, sorted references.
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
SELECT substr(row_key, 5) AS ubrn,
       max(CASE WHEN qualifier = 'p_ENT' THEN value END) AS ern,
       max(CASE WHEN starts_with(qualifier, 'c_') AND value = 'CH' THEN substr(qualifier, 3) END) AS crn,
       nullif(list_sort(list(substr(qualifier, 3)) FILTER (WHERE starts_with(qualifier, 'c_') AND value = 'PAYE')), []) AS payerefs,
       nullif(list_sort(list(substr(qualifier, 3)) FILTER (WHERE starts_with(qualifier, 'c_') AND value = 'VAT')), []) AS vatrefs
FROM cur WHERE starts_with(row_key, 'LEU~')
GROUP BY row_key
