-- Enterprise row keys split into layout, ern, period and agreement with ern.
WITH k AS (
    SELECT row_key, ern AS stored_ern, string_split(row_key, '~') AS parts FROM enterprise_register
), v AS (
    SELECT *, len(parts) IN (1, 2) AND parts[1] <> '' AS valid FROM k
)
SELECT row_key,
       CASE WHEN NOT valid THEN 'invalid' WHEN len(parts) = 1 THEN 'current' ELSE 'older' END AS layout,
       CASE WHEN valid THEN reverse(parts[1]) END AS ern,
       CASE WHEN valid AND len(parts) = 2 THEN parts[2] END AS period,
       coalesce(CASE WHEN valid THEN reverse(parts[1]) END = stored_ern, false) AS key_agrees
FROM v
