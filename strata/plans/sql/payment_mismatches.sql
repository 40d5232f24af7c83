, due AS (SELECT order_id, sum(price + freight) AS due FROM clean_lines GROUP BY 1),
paid AS (SELECT order_id, sum(amount) AS paid FROM pay GROUP BY 1),
x AS (
  SELECT l.order_id, CAST(coalesce(d.due, 0) AS DECIMAL(18,2)) AS due, CAST(coalesce(p.paid, 0) AS DECIMAL(18,2)) AS paid,
         d.order_id IS NULL AS no_lines, p.order_id IS NULL AS unpaid
  FROM latest l LEFT JOIN due d USING (order_id) LEFT JOIN paid p USING (order_id))
SELECT order_id, due, paid, CAST(paid - due AS DECIMAL(18,2)) AS diff,
       CASE WHEN unpaid THEN 'unpaid' WHEN no_lines THEN 'no_lines' WHEN paid > due THEN 'over' ELSE 'under' END AS kind
FROM x WHERE abs(paid - due) > 0.01
