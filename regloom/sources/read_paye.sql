-- PAYE extract with quarters read as whole numbers; anything else is null.
SELECT payeref,
       CASE WHEN regexp_full_match(trim(mar_jobs), '-?[0-9]+') THEN TRY_CAST(trim(mar_jobs) AS BIGINT) END AS mar_jobs,
       CASE WHEN regexp_full_match(trim(june_jobs), '-?[0-9]+') THEN TRY_CAST(trim(june_jobs) AS BIGINT) END AS june_jobs,
       CASE WHEN regexp_full_match(trim(sept_jobs), '-?[0-9]+') THEN TRY_CAST(trim(sept_jobs) AS BIGINT) END AS sept_jobs,
       CASE WHEN regexp_full_match(trim(dec_jobs), '-?[0-9]+') THEN TRY_CAST(trim(dec_jobs) AS BIGINT) END AS dec_jobs
FROM paye_extract
