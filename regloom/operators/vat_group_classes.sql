-- Every VAT group the feed holds (12-digit references), classed by how many
-- enterprises hold it, with its representatives and their turnover.
WITH cur AS (
    SELECT row_key, qualifier, value FROM (
        SELECT row_key, qualifier, value,
               row_number() OVER (PARTITION BY row_key, qualifier ORDER BY ts DESC, value DESC) AS rn
        FROM link_cells)
    WHERE rn = 1 AND value <> ''
), links AS (
    SELECT substr(row_key, 5) AS ubrn, value AS ern
    FROM cur WHERE starts_with(row_key, 'LEU~') AND qualifier = 'p_ENT'
), feed_units AS (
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
), ent AS (
    SELECT f.vat_refs, coalesce(l.ern, 'new:' || CAST(f.id AS VARCHAR)) AS ek
    FROM feed_units f LEFT JOIN links l ON l.ubrn = CAST(f.id AS VARCHAR)
), vrefs AS (
    SELECT DISTINCT ek, vatref FROM (SELECT ek, CAST(unnest(vat_refs) AS VARCHAR) AS vatref FROM ent)
    WHERE vatref IS NOT NULL AND regexp_full_match(vatref, '[0-9]{12}')
), vat AS (
    SELECT DISTINCT vatref,
       CASE WHEN regexp_full_match(trim(turnover), '-?[0-9]+') THEN TRY_CAST(trim(turnover) AS BIGINT) END AS turnover,
       CASE WHEN regexp_full_match(trim(record_type), '-?[0-9]+') THEN TRY_CAST(trim(record_type) AS INTEGER) END AS record_type
    FROM vat_extract
), rep AS (
    SELECT substr(vatref, 1, 9) AS vat_group, CAST(sum(turnover) AS BIGINT) AS rep_turnover,
           count(DISTINCT vatref) AS representatives
    FROM vat WHERE record_type = 1 AND vatref IN (SELECT vatref FROM vrefs) GROUP BY 1
), g AS (
    SELECT substr(vatref, 1, 9) AS vat_group, count(DISTINCT ek) AS enterprises FROM vrefs GROUP BY 1
)
SELECT g.vat_group, g.enterprises, CASE WHEN g.enterprises = 1 THEN 'contained' ELSE 'shared' END AS class,
       coalesce(rep.representatives, 0) AS representatives, rep.rep_turnover
FROM g LEFT JOIN rep USING (vat_group)
