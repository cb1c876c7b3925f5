-- The seven administrative measures per enterprise of the feed.  Enterprises
-- of new units have minted erns, so ern is null here for them and rows are
-- identified by founder_ubrn.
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
)
SELECT f.founder_ubrn, f.ern, w.paye_empees, w.paye_jobs,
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
