-- Per legal unit: births, returns, disappearances and changed references
-- between the stored links and this period's feed.
WITH cur AS (
    SELECT row_key, qualifier, value FROM (
        SELECT row_key, qualifier, value,
               row_number() OVER (PARTITION BY row_key, qualifier ORDER BY ts DESC, value DESC) AS rn
        FROM link_cells)
    WHERE rn = 1 AND value <> ''
), stored AS (
    SELECT substr(row_key, 5) AS ubrn,
           list_sort(coalesce(list(DISTINCT substr(qualifier, 3)) FILTER (WHERE starts_with(qualifier, 'c_') AND value = 'CH'), [])) AS s_ch,
           list_sort(coalesce(list(DISTINCT substr(qualifier, 3)) FILTER (WHERE starts_with(qualifier, 'c_') AND value = 'PAYE'), [])) AS s_paye,
           list_sort(coalesce(list(DISTINCT substr(qualifier, 3)) FILTER (WHERE starts_with(qualifier, 'c_') AND value = 'VAT'), [])) AS s_vat
    FROM cur WHERE starts_with(row_key, 'LEU~')
    GROUP BY row_key
    HAVING bool_or(qualifier = 'p_ENT')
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
), feed AS (
    SELECT CAST(id AS VARCHAR) AS ubrn,
           CASE WHEN trim(coalesce(company_no, '')) = '' THEN [] ELSE [company_no] END AS f_ch,
           list_sort(list_distinct(list_filter(coalesce(paye_refs, []), lambda x: x <> ''))) AS f_paye,
           list_sort(list_distinct(list_filter(CAST(coalesce(vat_refs, []) AS VARCHAR[]), lambda x: x IS NOT NULL))) AS f_vat
    FROM feed_units
), registered AS (
    SELECT DISTINCT ubrn FROM legal_unit_register
)
SELECT ubrn, 'birth' AS change FROM feed
WHERE ubrn NOT IN (SELECT ubrn FROM stored) AND ubrn NOT IN (SELECT ubrn FROM registered)
UNION ALL
SELECT ubrn, 'return' FROM feed
WHERE ubrn NOT IN (SELECT ubrn FROM stored) AND ubrn IN (SELECT ubrn FROM registered)
UNION ALL
SELECT ubrn, 'vanished' FROM stored WHERE ubrn NOT IN (SELECT ubrn FROM feed)
UNION ALL
SELECT f.ubrn, 'crn_changed' FROM feed f JOIN stored s USING (ubrn) WHERE f.f_ch <> s.s_ch
UNION ALL
SELECT f.ubrn, 'paye_changed' FROM feed f JOIN stored s USING (ubrn) WHERE f.f_paye <> s.s_paye
UNION ALL
SELECT f.ubrn, 'vat_changed' FROM feed f JOIN stored s USING (ubrn) WHERE f.f_vat <> s.s_vat
