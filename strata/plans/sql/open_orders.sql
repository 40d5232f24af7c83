, kept AS (SELECT * FROM latest WHERE coalesce(status, '') NOT IN ('canceled', 'unavailable') AND NOT (coalesce(status, '') = 'delivered' AND delivered_ts IS NULL)),
days AS (SELECT CAST(unnest(generate_series((SELECT min(purchase_ts)::DATE FROM kept), (SELECT max(purchase_ts)::DATE FROM kept), INTERVAL 1 DAY)) AS DATE) AS day),
open AS (
  SELECT day, CASE WHEN carrier_ts < day + INTERVAL 1 DAY THEN 'transit' WHEN approved_ts < day + INTERVAL 1 DAY THEN 'dispatch' ELSE 'approve' END AS step,
         coalesce(estimated_ts < day + INTERVAL 1 DAY, false) AS overdue
  FROM days JOIN kept ON purchase_ts < day + INTERVAL 1 DAY AND (delivered_ts IS NULL OR delivered_ts >= day + INTERVAL 1 DAY))
SELECT day, count(step) AS n_open, count(*) FILTER (step = 'approve') AS n_to_approve, count(*) FILTER (step = 'dispatch') AS n_to_dispatch,
       count(*) FILTER (step = 'transit') AS n_in_transit, count(*) FILTER (overdue) AS n_overdue
FROM days LEFT JOIN open USING (day) GROUP BY day
