, basket AS (SELECT DISTINCT order_id, product_id FROM clean_lines),
tot AS (SELECT count(DISTINCT order_id) AS n FROM basket),
prod AS (SELECT product_id, count(*) AS np FROM basket GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
  FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT product_a, product_b, n_orders, n_orders / tot.n AS support,
       (n_orders / tot.n) / ((pa.np / tot.n) * (pb.np / tot.n)) AS lift
FROM pairs JOIN prod pa ON pa.product_id = product_a JOIN prod pb ON pb.product_id = product_b CROSS JOIN tot
