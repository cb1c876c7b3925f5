-- Enterprise cells on the keep-list only.
SELECT row_key, qualifier, value FROM (
    SELECT row_key, 'ern' AS qualifier, ern AS value FROM enterprise_register
    UNION ALL
    SELECT row_key, 'prn' AS qualifier, prn AS value FROM enterprise_register
    UNION ALL
    SELECT row_key, 'name' AS qualifier, name AS value FROM enterprise_register
    UNION ALL
    SELECT row_key, 'postcode' AS qualifier, postcode AS value FROM enterprise_register
    UNION ALL
    SELECT row_key, 'sic07' AS qualifier, sic07 AS value FROM enterprise_register
    UNION ALL
    SELECT row_key, 'legal_status' AS qualifier, legal_status AS value FROM enterprise_register
    UNION ALL
    SELECT row_key, 'working_props' AS qualifier, working_props AS value FROM enterprise_register
) WHERE value IS NOT NULL
