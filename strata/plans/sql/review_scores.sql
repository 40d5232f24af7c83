-- Scored reviews (one per review and order) counted once per category label of their order's products.
, rv AS (
  SELECT review_id, order_id, CASE WHEN score BETWEEN 1 AND 5 THEN score END AS score, created_ts, answered_ts,
         coalesce(length(nullif(regexp_replace(regexp_replace(message, '\r\n?', chr(10), 'g'), '^\s+|\s+$', '', 'g'), '')), 0) AS n_chars
  FROM reviews),
one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id, order_id
                   ORDER BY answered_ts DESC NULLS LAST, n_chars DESC, created_ts DESC NULLS LAST, score DESC NULLS LAST) AS rn
                 FROM rv) WHERE rn = 1),
order_labels AS (
  SELECT DISTINCT p.order_id, coalesce(pl.category_label, 'unknown') AS category
  FROM (SELECT DISTINCT order_id, product_id FROM purchase_lines) p LEFT JOIN product_labels pl USING (product_id))
SELECT category, count(*) AS n_reviews, avg(score) AS mean_score,
       avg(CASE WHEN score <= 2 THEN 1.0 ELSE 0.0 END) AS low_share
FROM one JOIN order_labels USING (order_id) WHERE score IS NOT NULL GROUP BY category
