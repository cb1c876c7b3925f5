-- Enterprises whose row key, up to the first '~' and reversed, is not their ern.
SELECT row_key, ern, reverse(split_part(row_key, '~', 1)) AS key_ern
FROM enterprise_register
WHERE reverse(split_part(row_key, '~', 1)) IS DISTINCT FROM ern
