-- LEU -> CH per feed unit with a non-blank company number.
WITH feed_units AS (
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
)
SELECT 'LEU' AS parent_type, CAST(id AS VARCHAR) AS parent_id, 'CH' AS child_type, company_no AS child_id
FROM feed_units WHERE company_no IS NOT NULL AND trim(company_no) <> ''
