-- Object keys rebuilt from each run's start time.
SELECT o.object_key, r.run_id, strftime(r.started_ts, '%Y%m%d_%H%M%S') AS run_snapshot_id,
       o.source || '/' || strftime(r.started_ts, '%Y%m%d_%H%M%S') || '/' || o.name AS built_key,
       o.source || '/' || strftime(r.started_ts, '%Y%m%d_%H%M%S') || '/' || o.name = o.object_key AS key_matches
FROM landed_objects o JOIN snapshot_runs r ON o.source = r.source AND o.snapshot_id = r.snapshot_id
