-- Extract rows that cannot be used, each with the first rule it breaks.
SELECT 'paye' AS source, payeref AS ref,
       CASE WHEN trim(payeref) = '' THEN 'blank_ref' ELSE 'bad_quarter' END AS reason
FROM paye_extract
WHERE trim(payeref) = ''
   OR (trim(mar_jobs) <> '' AND NOT regexp_full_match(trim(mar_jobs), '[0-9]+'))
   OR (trim(june_jobs) <> '' AND NOT regexp_full_match(trim(june_jobs), '[0-9]+'))
   OR (trim(sept_jobs) <> '' AND NOT regexp_full_match(trim(sept_jobs), '[0-9]+'))
   OR (trim(dec_jobs) <> '' AND NOT regexp_full_match(trim(dec_jobs), '[0-9]+'))
UNION ALL
SELECT 'vat', vatref,
       CASE WHEN trim(vatref) = '' THEN 'blank_ref'
            WHEN NOT regexp_full_match(trim(vatref), '[0-9]{12}') THEN 'bad_ref'
            ELSE 'bad_turnover' END
FROM vat_extract
WHERE trim(vatref) = ''
   OR NOT regexp_full_match(trim(vatref), '[0-9]{12}')
   OR (trim(turnover) <> '' AND NOT regexp_full_match(trim(turnover), '-?[0-9]+'))
