-- VAT extract with turnover and record type read as whole numbers.
SELECT vatref,
       CASE WHEN regexp_full_match(trim(turnover), '-?[0-9]+') THEN TRY_CAST(trim(turnover) AS BIGINT) END AS turnover,
       CASE WHEN regexp_full_match(trim(record_type), '-?[0-9]+') THEN TRY_CAST(trim(record_type) AS INTEGER) END AS record_type
FROM vat_extract
