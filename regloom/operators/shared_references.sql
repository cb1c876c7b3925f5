-- References held by more than one feed legal unit, with each holder.
WITH feed_units AS (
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
), refs AS (
    SELECT DISTINCT 'CH' AS ref_type, company_no AS ref, CAST(id AS VARCHAR) AS ubrn
    FROM feed_units WHERE company_no IS NOT NULL AND trim(company_no) <> ''
    UNION
    SELECT 'VAT', CAST(r AS VARCHAR), CAST(id AS VARCHAR)
    FROM (SELECT id, unnest(vat_refs) AS r FROM feed_units) WHERE r IS NOT NULL
    UNION
    SELECT 'PAYE', r, CAST(id AS VARCHAR)
    FROM (SELECT id, unnest(paye_refs) AS r FROM feed_units) WHERE r IS NOT NULL AND trim(r) <> ''
), counts AS (
    SELECT ref_type, ref, count(*) AS holders FROM refs GROUP BY ref_type, ref HAVING count(*) > 1
)
SELECT r.ref_type, r.ref, r.ubrn, c.holders FROM refs r JOIN counts c USING (ref_type, ref)
