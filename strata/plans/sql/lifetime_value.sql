, rev AS (SELECT order_id, sum(price) AS revenue FROM clean_lines GROUP BY 1),
ltv AS (
  SELECT person_id, count(*) AS n_orders, CAST(coalesce(sum(r.revenue), 0) AS DECIMAL(18,2)) AS revenue,
         min(purchase_ts) AS first_order, max(purchase_ts) AS last_order
  FROM person_orders LEFT JOIN rev r USING (order_id) GROUP BY 1)
SELECT person_id, n_orders, revenue, first_order, last_order, CAST(revenue AS DOUBLE) / n_orders AS aov FROM ltv
