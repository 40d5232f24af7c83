, flags AS (
  SELECT order_id, status,
    NOT coalesce(status IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved'), false) AS f1,
    NOT coalesce(approved_ts IS NULL OR approved_ts >= purchase_ts, false) AS f2,
    NOT coalesce(delivered_ts IS NULL OR (carrier_ts IS NOT NULL AND delivered_ts >= carrier_ts), false) AS f3,
    NOT coalesce(NOT coalesce(status = 'delivered', false) OR delivered_ts IS NOT NULL, false) AS f4,
    shopper_id NOT IN (SELECT shopper_id FROM shoppers) AS f5
  FROM latest)
SELECT order_id, status,
  list_filter([CASE WHEN f1 THEN 'status_valid' END, CASE WHEN f2 THEN 'approved_after_purchase' END,
               CASE WHEN f3 THEN 'delivered_after_carrier' END, CASE WHEN f4 THEN 'delivered_has_time' END,
               CASE WHEN f5 THEN 'known_shopper' END], lambda x: x IS NOT NULL) AS failed_rules,
  NOT (f1 OR f2 OR f3 OR f4 OR f5) AS valid
FROM flags
