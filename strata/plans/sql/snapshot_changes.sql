-- Per file, each complete snapshot against the previous complete one.
WITH done AS (
  SELECT DISTINCT source, snapshot_id FROM snapshot_runs WHERE finished_ts IS NOT NULL),
pairs AS (
  SELECT source, snapshot_id, lag(snapshot_id) OVER (PARTITION BY source ORDER BY snapshot_id) AS prev_snapshot_id
  FROM done),
p AS (SELECT * FROM pairs WHERE prev_snapshot_id IS NOT NULL),
cur AS (SELECT p.source, p.snapshot_id, p.prev_snapshot_id, o.name, o.sha256
        FROM p JOIN landed_objects o ON o.source = p.source AND o.snapshot_id = p.snapshot_id),
prv AS (SELECT p.source, p.snapshot_id, p.prev_snapshot_id, o.name, o.sha256
        FROM p JOIN landed_objects o ON o.source = p.source AND o.snapshot_id = p.prev_snapshot_id)
SELECT coalesce(cur.source, prv.source) AS source,
       coalesce(cur.snapshot_id, prv.snapshot_id) AS snapshot_id,
       coalesce(cur.name, prv.name) AS name,
       coalesce(cur.prev_snapshot_id, prv.prev_snapshot_id) AS prev_snapshot_id,
       CASE WHEN prv.name IS NULL THEN 'added'
            WHEN cur.name IS NULL THEN 'removed'
            WHEN cur.sha256 <> prv.sha256 THEN 'changed'
            ELSE 'unchanged' END AS change
FROM cur FULL OUTER JOIN prv
  ON cur.source = prv.source AND cur.snapshot_id = prv.snapshot_id AND cur.name = prv.name
