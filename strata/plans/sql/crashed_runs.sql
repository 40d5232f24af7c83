-- Crashed runs, what they left behind and whether the day was retried.
SELECT r.run_id, r.source, r.snapshot_id,
       (SELECT count(*) FROM landed_objects o WHERE o.source = r.source AND o.snapshot_id = r.snapshot_id)::BIGINT AS n_objects,
       (SELECT coalesce(sum(size_bytes), 0) FROM landed_objects o WHERE o.source = r.source AND o.snapshot_id = r.snapshot_id)::BIGINT AS bytes,
       EXISTS (SELECT 1 FROM snapshot_runs s WHERE s.source = r.source
               AND CAST(s.started_ts AS DATE) = CAST(r.started_ts AS DATE) AND s.started_ts > r.started_ts) AS retried
FROM snapshot_runs r WHERE r.finished_ts IS NULL
