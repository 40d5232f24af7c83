SELECT order_id, shopper_id, nullif(lower(regexp_replace(status, '^\s+|\s+$', '', 'g')), '') AS status,
       purchase_ts, approved_ts, carrier_ts, delivered_ts, estimated_ts, extracted_ts,
       coalesce(nullif(lower(regexp_replace(status, '^\s+|\s+$', '', 'g')), '')
                IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved'),
                false) AS status_valid
FROM purchases
