-- Stored enterprises' employment recomputed beside the stored figure.
WITH n AS (
    SELECT row_key, ern,
        CASE WHEN regexp_full_match(trim(paye_empees), '-?[0-9]+') THEN TRY_CAST(trim(paye_empees) AS BIGINT) END AS paye_empees,
        coalesce(CASE WHEN regexp_full_match(trim(working_props), '-?[0-9]+') THEN TRY_CAST(trim(working_props) AS BIGINT) END, 0) AS working_props,
        CASE WHEN regexp_full_match(trim(employment), '-?[0-9]+') THEN TRY_CAST(trim(employment) AS BIGINT) END AS stored_employment
    FROM enterprise_register
)
SELECT row_key, ern, paye_empees, working_props,
       coalesce(paye_empees, 0) + working_props AS employment, stored_employment,
       coalesce(stored_employment = coalesce(paye_empees, 0) + working_props, false) AS agrees
FROM n
