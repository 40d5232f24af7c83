, x AS (
  SELECT strftime(extracted_ts, '%Y-%m') AS arrival_month,
         date_diff('microsecond', greatest(purchase_ts, approved_ts, carrier_ts, delivered_ts), extracted_ts) / 86400000000.0 AS lag
  FROM (SELECT DISTINCT * FROM purchases))
SELECT arrival_month, count(*) AS n_rows, count(*) FILTER (WHERE lag > 2) AS n_late,
       max(lag) FILTER (WHERE lag > 2) AS max_lag_days
FROM x GROUP BY 1
