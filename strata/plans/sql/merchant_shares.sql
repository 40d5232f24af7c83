, per AS (SELECT merchant_id, count(*) AS n_lines, sum(price) AS revenue FROM clean_lines GROUP BY 1),
t AS (SELECT sum(n_lines) AS nl, sum(revenue) AS rv FROM per)
SELECT merchant_id, CAST(row_number() OVER (ORDER BY revenue DESC, merchant_id) AS INT) AS rank, n_lines,
       n_lines / t.nl AS line_share, CAST(revenue AS DOUBLE) / CAST(t.rv AS DOUBLE) AS revenue_share,
       CAST(sum(revenue) OVER (ORDER BY revenue DESC, merchant_id ROWS UNBOUNDED PRECEDING) AS DOUBLE) / CAST(t.rv AS DOUBLE) AS cum_revenue_share
FROM per CROSS JOIN t
