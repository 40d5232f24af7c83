-- Objects, bytes, distinct contents and repeated-content bytes per source and month.
WITH firsts AS (SELECT source, sha256, min(snapshot_id) AS first_id FROM landed_objects GROUP BY ALL)
SELECT o.source, strftime(o.landed_ts, '%Y-%m') AS month,
       count(*)::BIGINT AS n_objects, sum(o.size_bytes)::BIGINT AS total_bytes,
       count(DISTINCT o.sha256)::BIGINT AS distinct_contents,
       sum(CASE WHEN o.snapshot_id > f.first_id THEN o.size_bytes ELSE 0 END)::BIGINT AS redundant_bytes
FROM landed_objects o JOIN firsts f ON o.source = f.source AND o.sha256 = f.sha256
GROUP BY 1, 2
