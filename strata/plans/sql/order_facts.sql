-- One row per order: its latest state, clean-line count and sums, payments and delivery.
, per_order AS (
  SELECT order_id, count(*) AS n_lines, sum(price) AS revenue, sum(freight) AS freight
  FROM clean_lines GROUP BY order_id),
paid AS (SELECT order_id, sum(CAST(amount AS DECIMAL(12,2))) AS paid FROM payments GROUP BY order_id)
SELECT l.order_id, l.shopper_id, l.status, l.purchase_ts,
       CAST(coalesce(p.n_lines, 0) AS INT) AS n_lines,
       CAST(coalesce(p.revenue, 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(p.freight, 0) AS DECIMAL(18,2)) AS freight,
       CAST(coalesce(y.paid, 0) AS DECIMAL(18,2)) AS paid,
       CASE WHEN l.delivered_ts IS NOT NULL
            THEN CAST(floor(date_diff('microsecond', l.purchase_ts, l.delivered_ts) / 86400000000.0) AS INT) END AS delivery_days,
       CASE WHEN l.delivered_ts IS NOT NULL THEN l.delivered_ts > l.estimated_ts END AS late
FROM latest l LEFT JOIN per_order p USING (order_id) LEFT JOIN paid y USING (order_id)
