WITH dated AS (
    SELECT CASE WHEN trim(coalesce(sic07, '')) = '' THEN ''
                ELSE left(CASE WHEN length(trim(sic07)) < 5 THEN lpad(trim(sic07), 5, '0') ELSE trim(sic07) END, 2) END AS division,
           CASE WHEN regexp_full_match(trim(birth_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN try_strptime(trim(birth_date), '%d/%m/%Y') END AS birth,
           CASE WHEN regexp_full_match(trim(death_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN try_strptime(trim(death_date), '%d/%m/%Y') END AS death,
           trim(coalesce(death_date, '')) = '' AS alive
    FROM legal_unit_register
),
lives AS (
    SELECT unnest([division, 'all']) AS division, year(birth) AS born, year(death) AS died
    FROM dated
    WHERE birth IS NOT NULL AND (alive OR death >= birth) AND year(birth) <= 2024
)
SELECT y.year::INTEGER AS year, division, count(*) AS active,
       count(*) FILTER (born = y.year) AS births,
       count(*) FILTER (died = y.year) AS deaths,
       CASE WHEN y.year <= 2019
            THEN count(*) FILTER (born = y.year AND (died IS NULL OR died >= born + 5)) END AS survived_5
FROM lives JOIN range(1, 2025) y(year) ON y.year BETWEEN born AND coalesce(died, 2024)
GROUP BY y.year, division
