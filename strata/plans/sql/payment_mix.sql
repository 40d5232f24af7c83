, per AS (
  SELECT strftime(l.purchase_ts, '%Y-%m') AS order_month, p.method, count(*) AS n_payments, sum(p.amount) AS amount
  FROM pay p JOIN latest l USING (order_id) GROUP BY 1, 2)
SELECT order_month, method, n_payments, CAST(amount AS DECIMAL(18,2)) AS amount,
       CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY order_month) AS DOUBLE) AS share
FROM per
