-- ENT -> LOU and REU -> LOU per local unit of the period (minted ids left null).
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
    SELECT f.id, l.ern, coalesce(l.ern, 'new:' || CAST(f.id AS VARCHAR)) AS ek,
           f.paye_refs, f.vat_refs
    FROM feed_units f LEFT JOIN links l ON l.ubrn = CAST(f.id AS VARCHAR)
), founders AS (
    SELECT ek, any_value(ern) AS ern, CAST(min(id) AS VARCHAR) AS founder_ubrn
    FROM ent GROUP BY ek
), paye AS (
    SELECT DISTINCT payeref,
       CASE WHEN regexp_full_match(trim(mar_jobs), '-?[0-9]+') THEN TRY_CAST(trim(mar_jobs) AS BIGINT) END AS q1,
       CASE WHEN regexp_full_match(trim(june_jobs), '-?[0-9]+') THEN TRY_CAST(trim(june_jobs) AS BIGINT) END AS q2,
       CASE WHEN regexp_full_match(trim(sept_jobs), '-?[0-9]+') THEN TRY_CAST(trim(sept_jobs) AS BIGINT) END AS q3,
       CASE WHEN regexp_full_match(trim(dec_jobs), '-?[0-9]+') THEN TRY_CAST(trim(dec_jobs) AS BIGINT) END AS q4
    FROM paye_extract
), paye_refs AS (
    SELECT DISTINCT ek, ref AS payeref
    FROM (SELECT ek, unnest(paye_refs) AS ref FROM ent)
    WHERE ref IS NOT NULL AND ref <> ''
), paye_m AS (
    SELECT r.ek,
           sum(p.q4) AS paye_jobs,
           sum(coalesce(p.q1, 0) + coalesce(p.q2, 0) + coalesce(p.q3, 0) + coalesce(p.q4, 0)) AS total,
           sum((p.q1 IS NOT NULL)::INT + (p.q2 IS NOT NULL)::INT + (p.q3 IS NOT NULL)::INT
               + (p.q4 IS NOT NULL)::INT) AS n
    FROM paye_refs r JOIN paye p USING (payeref)
    GROUP BY r.ek
), weights AS (
    SELECT ek, paye_jobs,
           CASE WHEN n > 0 THEN CAST(sign(total) * (abs(total) // 4) AS BIGINT) END AS paye_empees
    FROM paye_m
), vat AS (
    SELECT DISTINCT vatref,
       CASE WHEN regexp_full_match(trim(turnover), '-?[0-9]+') THEN TRY_CAST(trim(turnover) AS BIGINT) END AS turnover,
       CASE WHEN regexp_full_match(trim(record_type), '-?[0-9]+') THEN TRY_CAST(trim(record_type) AS INTEGER) END AS record_type
    FROM vat_extract
), vrefs AS (
    SELECT DISTINCT ek, vatref, substr(vatref, 1, 9) AS grp
    FROM (SELECT ek, CAST(unnest(vat_refs) AS VARCHAR) AS vatref FROM ent)
    WHERE vatref IS NOT NULL AND regexp_full_match(vatref, '[0-9]{12}')
), rep AS (
    SELECT substr(vatref, 1, 9) AS grp, sum(turnover) AS rep_turnover
    FROM vat WHERE record_type = 1 AND vatref IN (SELECT vatref FROM vrefs)
    GROUP BY 1
), std AS (
    SELECT v.ek, sum(x.turnover) AS std_turnover
    FROM vrefs v JOIN vat x USING (vatref) WHERE x.record_type = 0 GROUP BY v.ek
), ge AS (
    SELECT DISTINCT grp, ek FROM vrefs
), gs AS (
    SELECT ge.grp, count(*) AS n_ents, sum(w.paye_empees) AS wsum
    FROM ge LEFT JOIN weights w USING (ek) GROUP BY ge.grp
), shares AS (
    SELECT ge.ek, gs.n_ents, rep.rep_turnover,
           CASE WHEN gs.n_ents > 1 AND w.paye_empees IS NOT NULL AND gs.wsum IS NOT NULL
                     AND gs.wsum <> 0 AND rep.rep_turnover IS NOT NULL
                THEN sign(CAST(rep.rep_turnover AS HUGEINT) * w.paye_empees) * sign(gs.wsum)
                     * (abs(CAST(rep.rep_turnover AS HUGEINT) * w.paye_empees) // abs(gs.wsum))
           END AS share
    FROM ge JOIN gs USING (grp) LEFT JOIN rep USING (grp) LEFT JOIN weights w USING (ek)
), gm AS (
    SELECT ek,
           CAST(sum(CASE WHEN n_ents = 1 THEN rep_turnover END) AS BIGINT) AS cntd_turnover,
           CAST(sum(CASE WHEN n_ents > 1 THEN rep_turnover END) AS BIGINT) AS grp_turnover,
           CAST(sum(share) AS BIGINT) AS app_turnover
    FROM shares GROUP BY ek
), measures AS (
    SELECT f.ek, f.founder_ubrn, f.ern, w.paye_empees, w.paye_jobs,
           CAST(s.std_turnover AS BIGINT) AS std_turnover, g.cntd_turnover, g.grp_turnover,
           g.app_turnover,
           CASE WHEN s.std_turnover IS NULL AND g.cntd_turnover IS NULL AND g.app_turnover IS NULL
                THEN NULL
                ELSE CAST(coalesce(s.std_turnover, 0) + coalesce(g.cntd_turnover, 0)
                          + coalesce(g.app_turnover, 0) AS BIGINT) END AS ent_turnover
    FROM founders f
    LEFT JOIN weights w USING (ek)
    LEFT JOIN std s USING (ek)
    LEFT JOIN gm g USING (ek)
), lookup AS (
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
), stored AS (
    SELECT ern, coalesce(CASE WHEN trim(prn) <> '' THEN prn END, '0') AS prn, CASE WHEN trim(entref) <> '' THEN entref END AS entref, CASE WHEN trim(name) <> '' THEN name END AS name,
           CASE WHEN trim(trading_style) <> '' THEN trading_style END AS trading_style, coalesce(address1, '') AS address1,
           CASE WHEN trim(address2) <> '' THEN address2 END AS address2, CASE WHEN trim(address3) <> '' THEN address3 END AS address3,
           CASE WHEN trim(address4) <> '' THEN address4 END AS address4, CASE WHEN trim(address5) <> '' THEN address5 END AS address5,
           coalesce(postcode, '') AS postcode, coalesce(sic07, '') AS sic07,
           coalesce(legal_status, '') AS legal_status,
           coalesce(CASE WHEN regexp_full_match(trim(working_props), '-?[0-9]+') THEN TRY_CAST(trim(working_props) AS BIGINT) END, 0) AS working_props
    FROM enterprise_register
), refreshed AS (
    SELECT s.ern, s.prn, s.entref, s.name, s.trading_style, s.address1, s.address2, s.address3,
       s.address4, s.address5, s.postcode, coalesce((SELECT region FROM lookup WHERE tier = 'full' AND code = s.postcode), (SELECT region FROM lookup WHERE tier = 'outward' AND code = trim(substr(s.postcode, 1, greatest(length(s.postcode) - 3, 0)))), '') AS region, s.sic07,
       s.legal_status, m.paye_empees, m.paye_jobs, m.cntd_turnover, m.app_turnover,
       m.std_turnover, m.grp_turnover, m.ent_turnover, s.working_props,
       coalesce(m.paye_empees, 0) + s.working_props AS employment
FROM stored s LEFT JOIN measures m ON m.ern = s.ern

), births AS (
    SELECT ek, ern, founder_ubrn FROM founders
    WHERE ern IS NULL OR ern NOT IN (SELECT ern FROM enterprise_register)
), born AS (
    SELECT b.ern, CAST(NULL AS VARCHAR) AS prn, CAST(NULL AS VARCHAR) AS entref,
           coalesce(f.business_name, '') AS name, CAST(NULL AS VARCHAR) AS trading_style,
           coalesce(f.address1, '') AS address1, f.address2, f.address3, f.address4,
           f.address5, coalesce(f.post_code, 'XZ9 9XX') AS postcode, coalesce((SELECT region FROM lookup WHERE tier = 'full' AND code = coalesce(f.post_code, 'XZ9 9XX')), (SELECT region FROM lookup WHERE tier = 'outward' AND code = trim(substr(coalesce(f.post_code, 'XZ9 9XX'), 1, greatest(length(coalesce(f.post_code, 'XZ9 9XX')) - 3, 0)))), '') AS region,
           coalesce(f.industry_code, '') AS sic07, coalesce(f.legal_status, '') AS legal_status,
           m.paye_empees, m.paye_jobs, m.cntd_turnover, m.app_turnover, m.std_turnover,
           m.grp_turnover, m.ent_turnover, CAST(CASE f.legal_status WHEN '2' THEN 1 WHEN '3' THEN 2 ELSE 0 END AS BIGINT) AS working_props,
           coalesce(m.paye_empees, 0) + CAST(CASE f.legal_status WHEN '2' THEN 1 WHEN '3' THEN 2 ELSE 0 END AS BIGINT) AS employment, b.founder_ubrn
    FROM births b
    JOIN feed_units f ON CAST(f.id AS VARCHAR) = b.founder_ubrn
    LEFT JOIN measures m ON m.ek = b.ek
), ents AS (
    SELECT *, CAST(NULL AS VARCHAR) AS founder_ubrn FROM refreshed
    UNION ALL
    SELECT * FROM born
), new_ru AS (
    SELECT CAST(NULL AS VARCHAR) AS rurn, e.ern, e.name, e.entref, CAST(NULL AS VARCHAR) AS ruref,
           e.trading_style, e.legal_status, e.address1, e.address2, e.address3, e.address4,
           e.address5, e.postcode, e.sic07, e.paye_empees AS employees,
           CAST(NULL AS BIGINT) AS turnover, CAST(NULL AS VARCHAR) AS prn, e.region, e.employment
    FROM ents e
    WHERE e.ern IS NULL OR e.ern NOT IN (SELECT ern FROM reporting_unit_register)
), all_ru AS (
    SELECT coalesce(rurn, '') AS rurn, coalesce(ern, '') AS ern, coalesce(name, '') AS name,
           CASE WHEN trim(entref) <> '' THEN entref END AS entref, CASE WHEN trim(ruref) <> '' THEN ruref END AS ruref, CASE WHEN trim(trading_style) <> '' THEN trading_style END AS trading_style,
           coalesce(legal_status, '') AS legal_status, coalesce(address1, '') AS address1,
           CASE WHEN trim(address2) <> '' THEN address2 END AS address2, CASE WHEN trim(address3) <> '' THEN address3 END AS address3,
           CASE WHEN trim(address4) <> '' THEN address4 END AS address4, CASE WHEN trim(address5) <> '' THEN address5 END AS address5,
           coalesce(postcode, '') AS postcode, coalesce(sic07, '') AS sic07,
           CASE WHEN regexp_full_match(trim(employees), '-?[0-9]+') THEN TRY_CAST(trim(employees) AS BIGINT) END AS employees, CASE WHEN regexp_full_match(trim(turnover), '-?[0-9]+') THEN TRY_CAST(trim(turnover) AS BIGINT) END AS turnover,
           coalesce(CASE WHEN trim(prn) <> '' THEN prn END, '0') AS prn,
           coalesce((SELECT region FROM lookup WHERE tier = 'full' AND code = coalesce(postcode, '')), (SELECT region FROM lookup WHERE tier = 'outward' AND code = trim(substr(coalesce(postcode, ''), 1, greatest(length(coalesce(postcode, '')) - 3, 0)))), '') AS region,
           coalesce(CASE WHEN regexp_full_match(trim(employment), '-?[0-9]+') THEN TRY_CAST(trim(employment) AS BIGINT) END, 0) AS employment
    FROM reporting_unit_register
    UNION ALL
    SELECT * FROM new_ru
), new_lu AS (
    SELECT CAST(NULL AS VARCHAR) AS lurn, CAST(NULL AS VARCHAR) AS luref, r.ern,
           CAST(NULL AS VARCHAR) AS prn, r.rurn, r.ruref, r.name, r.entref, r.trading_style,
           r.address1, r.address2, r.address3, r.address4, r.address5, r.postcode, r.region,
           r.sic07, r.employees, r.employment
    FROM all_ru r
    WHERE r.rurn IS NULL OR r.rurn NOT IN (SELECT rurn FROM local_unit_register)
), all_lu AS (
    SELECT coalesce(lurn, '') AS lurn, CASE WHEN trim(luref) <> '' THEN luref END AS luref, coalesce(ern, '') AS ern,
               coalesce(CASE WHEN trim(prn) <> '' THEN prn END, '0') AS prn, coalesce(rurn, '') AS rurn, CASE WHEN trim(ruref) <> '' THEN ruref END AS ruref,
               coalesce(name, '') AS name, CASE WHEN trim(entref) <> '' THEN entref END AS entref,
               CASE WHEN trim(trading_style) <> '' THEN trading_style END AS trading_style, coalesce(address1, '') AS address1,
               CASE WHEN trim(address2) <> '' THEN address2 END AS address2, CASE WHEN trim(address3) <> '' THEN address3 END AS address3,
               CASE WHEN trim(address4) <> '' THEN address4 END AS address4, CASE WHEN trim(address5) <> '' THEN address5 END AS address5,
               coalesce(postcode, '') AS postcode, coalesce((SELECT region FROM lookup WHERE tier = 'full' AND code = coalesce(postcode, '')), (SELECT region FROM lookup WHERE tier = 'outward' AND code = trim(substr(coalesce(postcode, ''), 1, greatest(length(coalesce(postcode, '')) - 3, 0)))), '') AS region,
               coalesce(sic07, '') AS sic07, CASE WHEN regexp_full_match(trim(employees), '-?[0-9]+') THEN TRY_CAST(trim(employees) AS BIGINT) END AS employees,
               coalesce(CASE WHEN regexp_full_match(trim(employment), '-?[0-9]+') THEN TRY_CAST(trim(employment) AS BIGINT) END, 0) AS employment
        FROM local_unit_register
    UNION ALL
    SELECT * FROM new_lu
)
SELECT 'ENT' AS parent_type, ern AS parent_id, 'LOU' AS child_type, lurn AS child_id FROM all_lu
UNION ALL
SELECT 'REU', rurn, 'LOU', lurn FROM all_lu
