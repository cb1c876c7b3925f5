-- Current link cells folded into one map per row key.
WITH cur AS (
    SELECT row_key, qualifier, value FROM (
        SELECT row_key, qualifier, value,
               row_number() OVER (PARTITION BY row_key, qualifier ORDER BY ts DESC, value DESC) AS rn
        FROM link_cells)
    WHERE rn = 1 AND value <> ''
)
SELECT row_key, map_from_entries(list(struct_pack(k := qualifier, v := value))) AS cells
FROM cur GROUP BY row_key
