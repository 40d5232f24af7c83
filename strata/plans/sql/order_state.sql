-- Shared CTEs: cleaned exports, the latest version of each order, clean lines,
-- active orders of known accounts with their person, and cleaned payments.
WITH po AS (
  SELECT DISTINCT order_id, shopper_id,
         nullif(lower(regexp_replace(status, '^\s+|\s+$', '', 'g')), '') AS status,
         purchase_ts, approved_ts, carrier_ts, delivered_ts, estimated_ts, extracted_ts
  FROM purchases),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id
             ORDER BY extracted_ts DESC, delivered_ts IS NULL, carrier_ts IS NULL, status NULLS LAST,
                      purchase_ts, approved_ts, carrier_ts, delivered_ts, estimated_ts, shopper_id) AS rn,
         count(*) OVER (PARTITION BY order_id) AS n_versions
  FROM po),
latest AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
clean_lines AS (
  SELECT order_id, line_no, product_id, merchant_id, ship_limit_ts,
         CAST(price AS DECIMAL(12,2)) AS price,
         CAST(coalesce(freight, 0) AS DECIMAL(12,2)) AS freight
  FROM (SELECT DISTINCT order_id, line_no, product_id, merchant_id, ship_limit_ts, price, freight FROM purchase_lines)
  WHERE price > 0 AND (freight IS NULL OR freight >= 0)
    AND order_id IN (SELECT order_id FROM purchases)),
person_orders AS (
  SELECT l.order_id, s.person_id, l.purchase_ts
  FROM latest l JOIN shoppers s USING (shopper_id)
  WHERE l.status IS NULL OR l.status NOT IN ('canceled', 'unavailable')),
shopper_states AS (
  SELECT shopper_id, nullif(upper(regexp_replace(state, '^\s+|\s+$', '', 'g')), '') AS state FROM shoppers),
pay AS (
  SELECT DISTINCT order_id, payment_seq,
         nullif(lower(regexp_replace(method, '^\s+|\s+$', '', 'g')), '') AS method,
         installments, CAST(amount AS DECIMAL(12,2)) AS amount
  FROM payments),
product_labels AS (
  SELECT c.product_id, coalesce(n.category_en, c.category, 'unknown') AS category_label
  FROM (SELECT product_id, nullif(lower(regexp_replace(category, '^\s+|\s+$', '', 'g')), '') AS category FROM catalog) c
  LEFT JOIN (SELECT nullif(lower(regexp_replace(category, '^\s+|\s+$', '', 'g')), '') AS category,
                    min(category_en) AS category_en
             FROM category_names GROUP BY 1) n ON c.category = n.category)
