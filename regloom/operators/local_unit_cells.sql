-- Stored local units as cells under 'reversed ern~lurn'.
WITH u AS (SELECT reverse(coalesce(ern, '')) || '~' || coalesce(lurn, '') AS k, * FROM local_unit_register)
SELECT k AS row_key, qualifier, value FROM (
    SELECT k, 'prn' AS qualifier, coalesce(CASE WHEN trim(prn) <> '' THEN prn END, '0') AS value FROM u
    UNION ALL SELECT k, 'lurn', coalesce(lurn, '') FROM u
    UNION ALL SELECT k, 'ern', coalesce(ern, '') FROM u
    UNION ALL SELECT k, 'rurn', coalesce(rurn, '') FROM u
    UNION ALL SELECT k, 'name', coalesce(name, '') FROM u
    UNION ALL SELECT k, 'address1', coalesce(address1, '') FROM u
    UNION ALL SELECT k, 'postcode', coalesce(postcode, '') FROM u
    UNION ALL SELECT k, 'region', coalesce(region, '') FROM u
    UNION ALL SELECT k, 'sic07', coalesce(sic07, '') FROM u
    UNION ALL SELECT k, 'employees', coalesce(CAST(CASE WHEN regexp_full_match(trim(employees), '-?[0-9]+') THEN TRY_CAST(trim(employees) AS BIGINT) END AS VARCHAR), '') FROM u
    UNION ALL SELECT k, 'employment', CAST(coalesce(CASE WHEN regexp_full_match(trim(employment), '-?[0-9]+') THEN TRY_CAST(trim(employment) AS BIGINT) END, 0) AS VARCHAR) FROM u
    UNION ALL SELECT k, 'luref', CASE WHEN trim(luref) <> '' THEN luref END FROM u
    UNION ALL SELECT k, 'ruref', CASE WHEN trim(ruref) <> '' THEN ruref END FROM u
    UNION ALL SELECT k, 'entref', CASE WHEN trim(entref) <> '' THEN entref END FROM u
    UNION ALL SELECT k, 'trading_style', CASE WHEN trim(trading_style) <> '' THEN trading_style END FROM u
    UNION ALL SELECT k, 'address2', CASE WHEN trim(address2) <> '' THEN address2 END FROM u
    UNION ALL SELECT k, 'address3', CASE WHEN trim(address3) <> '' THEN address3 END FROM u
    UNION ALL SELECT k, 'address4', CASE WHEN trim(address4) <> '' THEN address4 END FROM u
    UNION ALL SELECT k, 'address5', CASE WHEN trim(address5) <> '' THEN address5 END FROM u
) WHERE value IS NOT NULL
