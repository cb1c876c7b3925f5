-- Reporting/local unit pairs listed on one side only.
WITH cur AS (
    -- current version of each link cell; '' means absent
    SELECT row_key, qualifier, value FROM (
        SELECT row_key, qualifier, value,
               row_number() OVER (PARTITION BY row_key, qualifier ORDER BY ts DESC, value DESC) AS rn
        FROM link_cells)
    WHERE rn = 1 AND value <> ''
), linked AS (
    SELECT row_key, substr(row_key, 5) AS ubrn, value AS ern
    FROM cur WHERE starts_with(row_key, 'LEU~') AND qualifier = 'p_ENT'
), erns AS (
    SELECT DISTINCT ern FROM enterprise_register
), listed AS (
    SELECT DISTINCT substr(row_key, 5) AS rurn, substr(qualifier, 3) AS lurn FROM cur
    WHERE starts_with(row_key, 'REU~') AND starts_with(qualifier, 'c_') AND value = 'LOU'
), pointing AS (
    SELECT DISTINCT value AS rurn, substr(row_key, 5) AS lurn FROM cur
    WHERE starts_with(row_key, 'LOU~') AND qualifier = 'p_REU'
)
SELECT rurn, lurn, 'listed_only' AS side FROM (SELECT * FROM listed EXCEPT SELECT * FROM pointing)
UNION ALL
SELECT rurn, lurn, 'pointing_only' FROM (SELECT * FROM pointing EXCEPT SELECT * FROM listed)
