-- Each feed unit's prn: the stored one, or a new one (not stated here).
WITH units AS (SELECT DISTINCT CAST(id AS VARCHAR) AS ubrn FROM unit_feed),
stored AS (SELECT ubrn, min(prn) AS prn FROM legal_unit_register GROUP BY ubrn)
SELECT u.ubrn, s.prn, s.ubrn IS NULL AS is_new FROM units u LEFT JOIN stored s USING (ubrn)
