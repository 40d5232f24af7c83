, per AS (
  SELECT strftime(l.purchase_ts, '%Y-%m') AS order_month, c.merchant_id, sum(c.price) AS revenue,
         count(DISTINCT c.order_id) AS n_orders
  FROM clean_lines c JOIN latest l USING (order_id) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY order_month ORDER BY revenue DESC, merchant_id) AS rk,
             sum(revenue) OVER (PARTITION BY order_month) AS mrev FROM per)
SELECT order_month, CAST(rk AS INT) AS rank, merchant_id, CAST(revenue AS DECIMAL(18,2)) AS revenue, n_orders,
       CAST(revenue AS DOUBLE) / CAST(mrev AS DOUBLE) AS share
FROM r WHERE rk <= 10
