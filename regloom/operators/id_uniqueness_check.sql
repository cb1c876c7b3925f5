-- Unit ids held by more than one row of their table.
SELECT 'enterprise' AS table_name, ern AS id, count(*) AS copies FROM enterprise_register GROUP BY ern HAVING count(*) > 1
UNION ALL SELECT 'legal_unit', ubrn, count(*) FROM legal_unit_register GROUP BY ubrn HAVING count(*) > 1
UNION ALL SELECT 'reporting_unit', rurn, count(*) FROM reporting_unit_register GROUP BY rurn HAVING count(*) > 1
UNION ALL SELECT 'local_unit', lurn, count(*) FROM local_unit_register GROUP BY lurn HAVING count(*) > 1
