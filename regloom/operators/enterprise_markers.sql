-- One marker cell per distinct stored ern.
SELECT DISTINCT reverse(ern) AS row_key, 'ern' AS qualifier, 'ENT' AS value FROM enterprise_register
