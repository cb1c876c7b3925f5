-- Stored local units as the typed 19-column table.
SELECT coalesce(lurn, '') AS lurn, CASE WHEN trim(luref) <> '' THEN luref END AS luref, coalesce(ern, '') AS ern,
       coalesce(CASE WHEN trim(prn) <> '' THEN prn END, '0') AS prn, coalesce(rurn, '') AS rurn,
       CASE WHEN trim(ruref) <> '' THEN ruref END AS ruref, coalesce(name, '') AS name, CASE WHEN trim(entref) <> '' THEN entref END AS entref, CASE WHEN trim(trading_style) <> '' THEN trading_style END AS trading_style,
       coalesce(address1, '') AS address1, CASE WHEN trim(address2) <> '' THEN address2 END AS address2, CASE WHEN trim(address3) <> '' THEN address3 END AS address3, CASE WHEN trim(address4) <> '' THEN address4 END AS address4,
       CASE WHEN trim(address5) <> '' THEN address5 END AS address5, coalesce(postcode, '') AS postcode, coalesce(region, '') AS region,
       coalesce(sic07, '') AS sic07, CASE WHEN regexp_full_match(trim(employees), '-?[0-9]+') THEN TRY_CAST(trim(employees) AS BIGINT) END AS employees,
       coalesce(CASE WHEN regexp_full_match(trim(employment), '-?[0-9]+') THEN TRY_CAST(trim(employment) AS BIGINT) END, 0) AS employment
FROM local_unit_register
