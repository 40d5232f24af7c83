-- Distinct orders per purchase day among rows exported at most three days after the day ended.
SELECT CAST(purchase_ts AS DATE) AS day, count(DISTINCT order_id)::BIGINT AS n_orders
FROM purchases
WHERE extracted_ts <= CAST(CAST(purchase_ts AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL 3 DAY
GROUP BY 1
