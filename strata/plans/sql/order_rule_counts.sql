, flags AS (
  SELECT
    NOT coalesce(status IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved'), false) AS f1,
    NOT coalesce(approved_ts IS NULL OR approved_ts >= purchase_ts, false) AS f2,
    NOT coalesce(delivered_ts IS NULL OR (carrier_ts IS NOT NULL AND delivered_ts >= carrier_ts), false) AS f3,
    NOT coalesce(NOT coalesce(status = 'delivered', false) OR delivered_ts IS NOT NULL, false) AS f4,
    shopper_id NOT IN (SELECT shopper_id FROM shoppers) AS f5
  FROM latest),
c AS (SELECT count(*) AS n, count(*) FILTER (f1) AS f1, count(*) FILTER (f2) AS f2, count(*) FILTER (f3) AS f3,
             count(*) FILTER (f4) AS f4, count(*) FILTER (f5) AS f5 FROM flags)
SELECT rule, n AS n_checked, n_failed, CASE WHEN n > 0 THEN n_failed / n ELSE 0.0 END AS fail_rate
FROM (SELECT 'status_valid' AS rule, n, f1 AS n_failed FROM c UNION ALL
      SELECT 'approved_after_purchase', n, f2 FROM c UNION ALL
      SELECT 'delivered_after_carrier', n, f3 FROM c UNION ALL
      SELECT 'delivered_has_time', n, f4 FROM c UNION ALL
      SELECT 'known_shopper', n, f5 FROM c)
