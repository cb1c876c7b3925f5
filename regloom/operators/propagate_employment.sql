-- Stored local units with their reporting unit's employment and a fresh region.
WITH lookup AS (
    SELECT tier, code, region FROM (
        SELECT tier, code, region,
               row_number() OVER (PARTITION BY tier, code ORDER BY n DESC, region) AS rn
        FROM (
            SELECT tier, code, region, count(*) AS n FROM (
                SELECT 'full' AS tier, pcds AS code, rgn AS region FROM postcode_regions
                UNION ALL
                SELECT 'outward', pcds, rgn FROM outward_regions)
            WHERE lower(trim(region)) NOT IN ('null', '')
            GROUP BY ALL))
    WHERE rn = 1
), lu AS (
    SELECT coalesce(lurn, '') AS lurn, CASE WHEN trim(luref) <> '' THEN luref END AS luref,
           coalesce(ern, '') AS ern, coalesce(CASE WHEN trim(prn) <> '' THEN prn END, '0') AS prn,
           coalesce(rurn, '') AS rurn, CASE WHEN trim(ruref) <> '' THEN ruref END AS ruref,
           coalesce(name, '') AS name, CASE WHEN trim(entref) <> '' THEN entref END AS entref,
           CASE WHEN trim(trading_style) <> '' THEN trading_style END AS trading_style,
           coalesce(address1, '') AS address1, CASE WHEN trim(address2) <> '' THEN address2 END AS address2,
           CASE WHEN trim(address3) <> '' THEN address3 END AS address3,
           CASE WHEN trim(address4) <> '' THEN address4 END AS address4,
           CASE WHEN trim(address5) <> '' THEN address5 END AS address5,
           coalesce(postcode, '') AS postcode, coalesce(sic07, '') AS sic07,
           CASE WHEN regexp_full_match(trim(employees), '-?[0-9]+') THEN TRY_CAST(trim(employees) AS BIGINT) END AS employees
    FROM local_unit_register
), ru AS (
    SELECT rurn, coalesce(CASE WHEN regexp_full_match(trim(employment), '-?[0-9]+') THEN TRY_CAST(trim(employment) AS BIGINT) END, 0) AS employment
    FROM reporting_unit_register
)
SELECT lu.lurn, lu.luref, lu.ern, lu.prn, lu.rurn, lu.ruref, lu.name, lu.entref, lu.trading_style,
       lu.address1, lu.address2, lu.address3, lu.address4, lu.address5, lu.postcode,
       coalesce(f.region, o.region, '') AS region, lu.sic07, lu.employees, ru.employment
FROM lu JOIN ru ON ru.rurn = lu.rurn
LEFT JOIN lookup f ON f.tier = 'full' AND f.code = lu.postcode
LEFT JOIN lookup o ON o.tier = 'outward' AND o.code = trim(substr(lu.postcode, 1, greatest(length(lu.postcode) - 3, 0)))
