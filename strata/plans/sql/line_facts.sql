-- One row per clean line with its order's shopper, time and status.
SELECT c.order_id, c.line_no, c.product_id, c.merchant_id, l.shopper_id, l.purchase_ts, l.status,
       CAST(c.price AS DECIMAL(18,2)) AS revenue, CAST(c.freight AS DECIMAL(18,2)) AS freight,
       CAST(c.price + c.freight AS DECIMAL(18,2)) AS gross
FROM clean_lines c JOIN latest l USING (order_id)
