-- Outward codes (postcode minus its last three characters, trimmed) with the
-- commonest usable region, ties to the smallest text.
WITH rows AS (
    SELECT trim(substr(pcds, 1, greatest(length(pcds) - 3, 0))) AS outward, rgn
    FROM postcode_regions
    WHERE rgn IS NOT NULL AND lower(trim(rgn)) NOT IN ('null', '')
), counted AS (
    SELECT outward, rgn, count(*) AS n FROM rows WHERE outward <> '' GROUP BY outward, rgn
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY outward ORDER BY n DESC, rgn) AS rn FROM counted
)
SELECT outward, rgn AS region FROM ranked WHERE rn = 1
