WITH cur AS (
  SELECT row_key, qualifier, max_by(value, (ts, value)) AS value
  FROM link_cells GROUP BY row_key, qualifier
), cells AS (
  SELECT split_part(row_key, '~', 1) AS kind, substr(row_key, instr(row_key, '~') + 1) AS id, qualifier, value
  FROM cur WHERE value <> ''
), leu AS (SELECT id, value AS ern FROM cells WHERE kind = 'LEU' AND qualifier = 'p_ENT'),
reu AS (SELECT id, value AS ern FROM cells WHERE kind = 'REU' AND qualifier = 'p_ENT')
SELECT ern, 'LEU' AS unit_type, id AS unit_id, 'ENT' AS parent_type, ern AS parent_id FROM leu
UNION ALL
SELECT ern, c.value, substr(c.qualifier, 3), 'LEU', c.id FROM cells c JOIN leu USING (id)
WHERE c.kind = 'LEU' AND c.qualifier LIKE 'c\_%' ESCAPE '\' AND c.value IN ('CH', 'VAT', 'PAYE')
UNION ALL
SELECT ern, 'REU', id, 'ENT', ern FROM reu
UNION ALL
SELECT reu.ern, 'LOU', c.id, 'REU', reu.id FROM cells c JOIN reu ON c.value = reu.id
WHERE c.kind = 'LOU' AND c.qualifier = 'p_REU'
