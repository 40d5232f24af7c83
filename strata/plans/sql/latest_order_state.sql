-- The stored state of each order: its latest version's status and times.
SELECT order_id, status, purchase_ts, delivered_ts, extracted_ts FROM latest
