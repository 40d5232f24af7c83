SELECT coalesce(s.state, 'unknown') AS state, strftime(purchase_ts, '%Y-%m') AS order_month, count(*) AS n_delivered,
       avg(date_diff('microsecond', purchase_ts, delivered_ts) / 86400000000.0) AS mean_days,
       avg(CASE WHEN delivered_ts > estimated_ts THEN 1.0 ELSE 0.0 END) AS late_share
FROM latest l LEFT JOIN shopper_states s USING (shopper_id)
WHERE status = 'delivered' AND delivered_ts IS NOT NULL
GROUP BY 1, 2
