-- Merchants with cleaned geography and the first and last purchase time of their clean lines.
, sales AS (
  SELECT c.merchant_id, min(l.purchase_ts) AS first_sale, max(l.purchase_ts) AS last_sale
  FROM clean_lines c JOIN latest l USING (order_id) GROUP BY c.merchant_id)
SELECT m.merchant_id, regexp_replace(m.trade_name, '^\s+|\s+$', '', 'g') AS trade_name,
       nullif(nfc_normalize(lower(regexp_replace(regexp_replace(m.city, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))), '') AS city,
       CASE WHEN regexp_full_match(upper(regexp_replace(m.state, '^\s+|\s+$', '', 'g')), '[A-Z]{2}')
            THEN upper(regexp_replace(m.state, '^\s+|\s+$', '', 'g')) END AS state,
       s.first_sale, s.last_sale
FROM merchants m LEFT JOIN sales s USING (merchant_id)
