-- Products with cleaned category, English name, label and size measures (0 as null).
WITH names AS (
  SELECT nullif(lower(regexp_replace(category, '^\s+|\s+$', '', 'g')), '') AS category, min(category_en) AS category_en
  FROM category_names GROUP BY 1 HAVING category IS NOT NULL),
c AS (
  SELECT product_id, nullif(lower(regexp_replace(category, '^\s+|\s+$', '', 'g')), '') AS category,
         nullif(weight_g, 0) AS weight_g, nullif(length_cm, 0) AS l, nullif(height_cm, 0) AS h, nullif(width_cm, 0) AS w
  FROM catalog)
SELECT c.product_id, c.category, n.category_en, coalesce(n.category_en, c.category, 'unknown') AS category_label,
       CAST(c.weight_g AS INT) AS weight_g, CAST(c.l AS BIGINT) * c.h * c.w AS volume_cm3
FROM c LEFT JOIN names n ON c.category = n.category
