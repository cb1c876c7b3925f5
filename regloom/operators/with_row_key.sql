-- Local-unit row keys split in the current or the older layout.
WITH k AS (
    SELECT row_key, ern AS stored_ern, lurn, string_split(row_key, '~') AS parts
    FROM local_unit_register
)
SELECT row_key,
       CASE len(parts) WHEN 2 THEN 'current' WHEN 3 THEN 'older' ELSE 'invalid' END AS layout,
       CASE WHEN len(parts) IN (2, 3) THEN reverse(parts[1]) END AS ern,
       CASE WHEN len(parts) = 3 THEN parts[2] END AS period,
       CASE WHEN len(parts) IN (2, 3) THEN parts[len(parts)] END AS unit_id,
       coalesce(CASE WHEN len(parts) IN (2, 3) THEN reverse(parts[1]) = stored_ern
                     AND parts[len(parts)] = lurn END, false) AS key_agrees
FROM k
