-- Enterprise rows as cells under the reversed ern; six cells always written.
SELECT reverse(ern) AS row_key, qualifier, value FROM (
    SELECT ern, 'ern' AS qualifier, coalesce(ern, '') AS value FROM enterprise_register
    UNION ALL SELECT ern, 'prn', coalesce(prn, '') FROM enterprise_register
    UNION ALL SELECT ern, 'working_props', coalesce(working_props, '0') FROM enterprise_register
    UNION ALL SELECT ern, 'employment', coalesce(employment, '0') FROM enterprise_register
    UNION ALL SELECT ern, 'region', coalesce(region, '0') FROM enterprise_register
    UNION ALL SELECT ern, 'sic07', coalesce(sic07, '') FROM enterprise_register
    UNION ALL SELECT ern, 'entref', entref FROM enterprise_register
    UNION ALL SELECT ern, 'name', name FROM enterprise_register
    UNION ALL SELECT ern, 'trading_style', trading_style FROM enterprise_register
    UNION ALL SELECT ern, 'address1', address1 FROM enterprise_register
    UNION ALL SELECT ern, 'address2', address2 FROM enterprise_register
    UNION ALL SELECT ern, 'address3', address3 FROM enterprise_register
    UNION ALL SELECT ern, 'address4', address4 FROM enterprise_register
    UNION ALL SELECT ern, 'address5', address5 FROM enterprise_register
    UNION ALL SELECT ern, 'postcode', postcode FROM enterprise_register
    UNION ALL SELECT ern, 'legal_status', legal_status FROM enterprise_register
    UNION ALL SELECT ern, 'paye_empees', paye_empees FROM enterprise_register
    UNION ALL SELECT ern, 'paye_jobs', paye_jobs FROM enterprise_register
    UNION ALL SELECT ern, 'cntd_turnover', cntd_turnover FROM enterprise_register
    UNION ALL SELECT ern, 'app_turnover', app_turnover FROM enterprise_register
    UNION ALL SELECT ern, 'std_turnover', std_turnover FROM enterprise_register
    UNION ALL SELECT ern, 'grp_turnover', grp_turnover FROM enterprise_register
    UNION ALL SELECT ern, 'ent_turnover', ent_turnover FROM enterprise_register
) WHERE value IS NOT NULL
