, sold AS (
  SELECT c.price, c.freight, l.purchase_ts, coalesce(s.state, 'unknown') AS state
  FROM clean_lines c JOIN latest l USING (order_id) LEFT JOIN shopper_states s USING (shopper_id))
SELECT state, CAST(year(purchase_ts) AS INT) AS year, CAST(sum(price) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(freight) AS DECIMAL(18,2)) AS freight,
       CAST(sum(freight) AS DOUBLE) / CAST(sum(price) AS DOUBLE) AS freight_share
FROM sold GROUP BY 1, 2
