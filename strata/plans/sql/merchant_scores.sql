, sold AS (SELECT c.*, l.status, l.carrier_ts FROM clean_lines c JOIN latest l USING (order_id)),
orders AS (SELECT DISTINCT merchant_id, order_id, status FROM sold),
scored AS (SELECT DISTINCT review_id, order_id, score FROM reviews WHERE score BETWEEN 1 AND 5),
rev AS (SELECT merchant_id, count(*) AS n, avg(score) AS mean FROM orders JOIN scored USING (order_id) GROUP BY 1),
handed AS (SELECT merchant_id, count(carrier_ts) AS n, avg(CASE WHEN carrier_ts > ship_limit_ts THEN 1.0 WHEN carrier_ts IS NOT NULL THEN 0.0 END) AS late FROM sold GROUP BY 1)
SELECT merchant_id, count(*) AS n_orders, avg(CASE WHEN status IN ('canceled', 'unavailable') THEN 1.0 ELSE 0.0 END) AS unfulfilled_share,
       any_value(h.n) AS n_handed, any_value(h.late) AS late_share, coalesce(any_value(r.n), 0) AS n_reviews, any_value(r.mean) AS mean_score
FROM orders JOIN handed h USING (merchant_id) LEFT JOIN rev r USING (merchant_id) GROUP BY merchant_id
