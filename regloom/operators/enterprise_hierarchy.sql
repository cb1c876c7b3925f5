-- Each linked enterprise with its legal units and its reporting units'
-- local units, nested and sorted.
WITH cur AS (
    SELECT row_key, qualifier, value FROM (
        SELECT row_key, qualifier, value,
               row_number() OVER (PARTITION BY row_key, qualifier ORDER BY ts DESC, value DESC) AS rn
        FROM link_cells)
    WHERE rn = 1 AND value <> ''
), leu AS (
    SELECT substr(row_key, 5) AS ubrn,
           max(CASE WHEN qualifier = 'p_ENT' THEN value END) AS ern,
           max(CASE WHEN starts_with(qualifier, 'c_') AND value = 'CH' THEN substr(qualifier, 3) END) AS crn,
           nullif(list_sort(list(substr(qualifier, 3)) FILTER (WHERE starts_with(qualifier, 'c_') AND value = 'PAYE')), []) AS payerefs,
           nullif(list_sort(list(substr(qualifier, 3)) FILTER (WHERE starts_with(qualifier, 'c_') AND value = 'VAT')), []) AS vatrefs
    FROM cur WHERE starts_with(row_key, 'LEU~') GROUP BY row_key
), ru AS (
    SELECT substr(row_key, 5) AS rurn, value AS ern FROM cur
    WHERE starts_with(row_key, 'REU~') AND qualifier = 'p_ENT'
), lou AS (
    SELECT value AS rurn, list_sort(list(substr(row_key, 5))) AS local_units FROM cur
    WHERE starts_with(row_key, 'LOU~') AND qualifier = 'p_REU' GROUP BY value
), erns AS (
    SELECT ern FROM leu WHERE ern IS NOT NULL UNION SELECT ern FROM ru
)
SELECT e.ern,
       coalesce((SELECT list(struct_pack(ubrn := l.ubrn, crn := l.crn, payerefs := l.payerefs,
                                         vatrefs := l.vatrefs) ORDER BY l.ubrn)
                 FROM leu l WHERE l.ern = e.ern), []) AS legal_units,
       coalesce((SELECT list(struct_pack(rurn := r.rurn, local_units := coalesce(o.local_units, []))
                             ORDER BY r.rurn)
                 FROM ru r LEFT JOIN lou o ON o.rurn = r.rurn WHERE r.ern = e.ern), []) AS reporting_units
FROM erns e
