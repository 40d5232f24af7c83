-- Objects and bytes per source plus the overall row with source null.
SELECT source, count(*)::BIGINT AS n_objects, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM landed_objects GROUP BY ROLLUP (source)
UNION ALL
SELECT NULL, 0, 0 WHERE NOT EXISTS (SELECT 1 FROM landed_objects)
