SELECT strftime(purchase_ts, '%Y-%m') AS order_month, status, count(*) AS n_orders, count(approved_ts) AS n_approved,
       count(carrier_ts) AS n_shipped, count(delivered_ts) AS n_delivered
FROM latest GROUP BY 1, 2
