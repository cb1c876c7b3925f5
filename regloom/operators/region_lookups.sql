-- Both lookups cleaned to one region per code: usable rows only, commonest
-- region per code, ties to the smallest text.
WITH rows AS (
    SELECT 'full' AS tier, pcds AS code, rgn AS region FROM postcode_regions
    UNION ALL
    SELECT 'outward', pcds, rgn FROM outward_regions
), counted AS (
    SELECT tier, code, region, count(*) AS n
    FROM rows
    WHERE code IS NOT NULL AND region IS NOT NULL
      AND lower(trim(region)) NOT IN ('null', '')
    GROUP BY tier, code, region
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tier, code ORDER BY n DESC, region) AS rn
    FROM counted
)
SELECT tier, code, region FROM ranked WHERE rn = 1
