, rev AS (SELECT order_id, sum(price) AS revenue FROM clean_lines GROUP BY 1),
ltv AS (
  SELECT person_id, count(*) AS n_orders, CAST(coalesce(sum(r.revenue), 0) AS DECIMAL(18,2)) AS revenue,
         max(purchase_ts) AS last_order
  FROM person_orders LEFT JOIN rev r USING (order_id) GROUP BY 1),
base AS (
  SELECT person_id,
         CAST(floor(date_diff('microsecond', last_order, (SELECT max(purchase_ts) FROM purchases)) / 86400000000.0) AS INT) AS recency_days,
         n_orders AS frequency, revenue AS monetary
  FROM ltv)
SELECT person_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INT) AS r,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / count(*) OVER ()) AS INT) AS f,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / count(*) OVER ()) AS INT) AS m
FROM base
