, cat AS (SELECT product_id, nullif(lower(regexp_replace(category, '^\s+|\s+$', '', 'g')), '') AS category FROM catalog),
names AS (SELECT DISTINCT nullif(lower(regexp_replace(category, '^\s+|\s+$', '', 'g')), '') AS category FROM category_names),
missing AS (SELECT * FROM cat WHERE category IS NOT NULL AND category NOT IN (SELECT category FROM names WHERE category IS NOT NULL))
SELECT m.category, count(DISTINCT m.product_id) AS n_products, count(c.order_id) AS n_lines,
       CAST(coalesce(sum(c.price), 0) AS DECIMAL(18,2)) AS revenue
FROM missing m LEFT JOIN clean_lines c USING (product_id) GROUP BY 1
