SELECT strftime(l.purchase_ts, '%Y-%m') AS order_month, coalesce(p.category_label, 'unknown') AS category,
       count(DISTINCT c.order_id) AS n_orders, count(*) AS n_items,
       CAST(sum(c.price) AS DECIMAL(18,2)) AS revenue, CAST(sum(c.freight) AS DECIMAL(18,2)) AS freight
FROM clean_lines c JOIN latest l USING (order_id) LEFT JOIN product_labels p USING (product_id)
GROUP BY 1, 2
