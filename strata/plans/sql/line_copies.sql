SELECT order_id, line_no, product_id, merchant_id, ship_limit_ts, price, freight, CAST(count(*) AS INT) AS n_copies
FROM purchase_lines GROUP BY ALL
