SELECT order_id, shopper_id, status, purchase_ts, approved_ts, carrier_ts, delivered_ts, estimated_ts,
       extracted_ts, CAST(n_versions AS INT) AS n_versions
FROM latest
