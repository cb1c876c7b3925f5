-- Local units whose ern is not registered.
SELECT ern, lurn, row_key FROM local_unit_register
WHERE ern NOT IN (SELECT ern FROM enterprise_register WHERE ern IS NOT NULL)
