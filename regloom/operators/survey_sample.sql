WITH frame AS (
  SELECT CASE WHEN trim(coalesce(sic07, '')) = '' THEN ''
              ELSE left(lpad(trim(sic07), 5, '0'), 2) END AS division,
         rurn, ern, prn, row_key, CAST(trim(prn) AS DECIMAL(38, 30)) AS number
  FROM reporting_unit_register
  WHERE regexp_full_match(trim(prn), '0+(\.[0-9]*)?|\.[0-9]+')
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY division ORDER BY number < 0.5, number, rurn NULLS FIRST,
                               row_key NULLS FIRST) AS position
  FROM frame
)
SELECT division, rurn, ern, prn, position FROM placed WHERE position <= 10
