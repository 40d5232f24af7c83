-- Objects of each source's newest complete snapshot.
SELECT o.object_key, o.source, o.snapshot_id, o.name, o.size_bytes
FROM landed_objects o
JOIN (SELECT source, max(snapshot_id) AS snapshot_id FROM snapshot_runs
      WHERE finished_ts IS NOT NULL GROUP BY source) c
  ON o.source = c.source AND o.snapshot_id = c.snapshot_id
