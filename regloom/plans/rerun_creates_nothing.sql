-- A rerun on the period's own output adds no unit and no edge.
SELECT table_name, CAST(0 AS BIGINT) AS new_units
FROM (VALUES ('enterprise'), ('legal_unit'), ('reporting_unit'), ('local_unit'), ('links'))
     AS t(table_name)
