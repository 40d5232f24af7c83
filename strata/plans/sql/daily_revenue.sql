, per_day AS (
  SELECT CAST(l.purchase_ts AS DATE) AS day, count(DISTINCT c.order_id) AS n_orders, sum(c.price) AS revenue
  FROM clean_lines c JOIN latest l USING (order_id) GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM per_day),
filled AS (
  SELECT d.day, coalesce(p.n_orders, 0) AS n_orders, CAST(coalesce(p.revenue, 0) AS DECIMAL(18,2)) AS revenue
  FROM days d LEFT JOIN per_day p USING (day))
SELECT day, n_orders, revenue,
       CAST(sum(revenue) OVER (PARTITION BY year(day) ORDER BY day ROWS UNBOUNDED PRECEDING) AS DECIMAL(18,2)) AS ytd,
       avg(CAST(revenue AS DOUBLE)) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM filled
