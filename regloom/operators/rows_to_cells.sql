-- Every non-null stored enterprise value as a cell.
SELECT row_key, qualifier, value FROM (
    SELECT row_key, 'ern' AS qualifier, ern AS value FROM enterprise_register
    UNION ALL
    SELECT row_key, 'prn' AS qualifier, prn AS value FROM enterprise_register
    UNION ALL
    SELECT row_key, 'entref' AS qualifier, entref AS value FROM enterprise_register
    UNION ALL
    SELECT row_key, 'name' AS qualifier, name AS value FROM enterprise_register
    UNION ALL
    SELECT row_key, 'trading_style' AS qualifier, trading_style AS value FROM enterprise_register
    UNION ALL
    SELECT row_key, 'address1' AS qualifier, address1 AS value FROM enterprise_register
    UNION ALL
    SELECT row_key, 'address2' AS qualifier, address2 AS value FROM enterprise_register
    UNION ALL
    SELECT row_key, 'address3' AS qualifier, address3 AS value FROM enterprise_register
    UNION ALL
    SELECT row_key, 'address4' AS qualifier, address4 AS value FROM enterprise_register
    UNION ALL
    SELECT row_key, 'address5' AS qualifier, address5 AS value FROM enterprise_register
    UNION ALL
    SELECT row_key, 'postcode' AS qualifier, postcode AS value FROM enterprise_register
    UNION ALL
    SELECT row_key, 'region' AS qualifier, region AS value FROM enterprise_register
    UNION ALL
    SELECT row_key, 'sic07' AS qualifier, sic07 AS value FROM enterprise_register
    UNION ALL
    SELECT row_key, 'legal_status' AS qualifier, legal_status AS value FROM enterprise_register
    UNION ALL
    SELECT row_key, 'paye_empees' AS qualifier, paye_empees AS value FROM enterprise_register
    UNION ALL
    SELECT row_key, 'paye_jobs' AS qualifier, paye_jobs AS value FROM enterprise_register
    UNION ALL
    SELECT row_key, 'cntd_turnover' AS qualifier, cntd_turnover AS value FROM enterprise_register
    UNION ALL
    SELECT row_key, 'app_turnover' AS qualifier, app_turnover AS value FROM enterprise_register
    UNION ALL
    SELECT row_key, 'std_turnover' AS qualifier, std_turnover AS value FROM enterprise_register
    UNION ALL
    SELECT row_key, 'grp_turnover' AS qualifier, grp_turnover AS value FROM enterprise_register
    UNION ALL
    SELECT row_key, 'ent_turnover' AS qualifier, ent_turnover AS value FROM enterprise_register
    UNION ALL
    SELECT row_key, 'working_props' AS qualifier, working_props AS value FROM enterprise_register
    UNION ALL
    SELECT row_key, 'employment' AS qualifier, employment AS value FROM enterprise_register
) WHERE value IS NOT NULL
