SELECT installments, count(*) AS n_payments, CAST(sum(amount) AS DECIMAL(18,2)) AS amount,
       CAST(sum(amount) AS DOUBLE) / count(*) AS mean_amount
FROM pay WHERE method = 'credit_card' GROUP BY 1
