-- Stored legal units as the typed 21-column table, ern from the row key.
SELECT coalesce(ubrn, '') AS ubrn, reverse(split_part(row_key, '~', 1)) AS ern,
       coalesce(CASE WHEN trim(prn) <> '' THEN prn END, '0') AS prn, CASE WHEN trim(crn) <> '' THEN crn END AS crn,
       coalesce(name, '') AS name, CASE WHEN trim(trading_style) <> '' THEN trading_style END AS trading_style, coalesce(address1, '') AS address1,
       CASE WHEN trim(address2) <> '' THEN address2 END AS address2, CASE WHEN trim(address3) <> '' THEN address3 END AS address3, CASE WHEN trim(address4) <> '' THEN address4 END AS address4, CASE WHEN trim(address5) <> '' THEN address5 END AS address5,
       coalesce(postcode, '') AS postcode, coalesce(sic07, '') AS sic07,
       CASE WHEN regexp_full_match(trim(paye_jobs), '-?[0-9]+') THEN TRY_CAST(trim(paye_jobs) AS BIGINT) END AS paye_jobs, CASE WHEN trim(turnover) <> '' THEN turnover END AS turnover, coalesce(legal_status, '') AS legal_status,
       CASE WHEN trim(trading_status) <> '' THEN trading_status END AS trading_status, coalesce(birth_date, '') AS birth_date, CASE WHEN trim(death_date) <> '' THEN death_date END AS death_date,
       CASE WHEN trim(death_code) <> '' THEN death_code END AS death_code, CASE WHEN trim(uprn) <> '' THEN uprn END AS uprn
FROM legal_unit_register
