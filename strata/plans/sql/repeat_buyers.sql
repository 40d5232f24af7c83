, per AS (SELECT person_id, strftime(min(purchase_ts), '%Y-%m') AS first_month, count(*) AS n FROM person_orders GROUP BY 1)
SELECT first_month, count(*) AS n_persons, count(*) FILTER (WHERE n >= 2) AS n_repeat,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate
FROM per GROUP BY 1
