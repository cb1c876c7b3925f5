-- Region of each feed unit: full postcode, else outward code, else ''.
WITH clean AS (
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
), feed_units AS (
    -- one row per id: the smallest row, comparing the other columns in order
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id ORDER BY business_name NULLS FIRST, industry_code NULLS FIRST,
            legal_status NULLS FIRST, address1 NULLS FIRST, address2 NULLS FIRST,
            address3 NULLS FIRST, address4 NULLS FIRST, address5 NULLS FIRST,
            post_code NULLS FIRST, trading_status NULLS FIRST, turnover NULLS FIRST,
            employment_bands NULLS FIRST, uprn NULLS FIRST, company_no NULLS FIRST,
            paye_refs NULLS FIRST, vat_refs NULLS FIRST) AS rn
        FROM unit_feed)
    WHERE rn = 1
), units AS (
    SELECT CAST(id AS VARCHAR) AS ubrn, coalesce(post_code, 'XZ9 9XX') AS postcode
    FROM feed_units
)
SELECT u.ubrn, u.postcode,
       coalesce(f.region, o.region, '') AS region,
       CASE WHEN f.region IS NOT NULL THEN 'full'
            WHEN o.region IS NOT NULL THEN 'outward' ELSE 'none' END AS tier
FROM units u
LEFT JOIN clean f ON f.tier = 'full' AND f.code = u.postcode
LEFT JOIN clean o ON o.tier = 'outward'
                 AND o.code = trim(substr(u.postcode, 1, greatest(length(u.postcode) - 3, 0)))
