-- Current link cells left after retracting the feed's legal units.
WITH cur AS (
    SELECT row_key, qualifier, value FROM (
        SELECT row_key, qualifier, value,
               row_number() OVER (PARTITION BY row_key, qualifier ORDER BY ts DESC, value DESC) AS rn
        FROM link_cells)
    WHERE rn = 1 AND value <> ''
), feed AS (
    SELECT DISTINCT CAST(id AS VARCHAR) AS ubrn FROM unit_feed
), ref_rows AS (
    SELECT DISTINCT row_key FROM cur
    WHERE (starts_with(row_key, 'CH~') OR starts_with(row_key, 'VAT~') OR starts_with(row_key, 'PAYE~'))
      AND qualifier = 'p_LEU' AND value IN (SELECT ubrn FROM feed)
)
SELECT row_key, qualifier, value FROM cur
WHERE row_key NOT IN (SELECT row_key FROM ref_rows)
  AND (row_key NOT IN (SELECT 'LEU~' || ubrn FROM feed) OR qualifier = 'p_ENT')
