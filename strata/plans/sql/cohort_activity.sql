, om AS (SELECT DISTINCT person_id, year(purchase_ts) * 12 + month(purchase_ts) - 1 AS m FROM person_orders),
firsts AS (SELECT person_id, min(m) AS c FROM om GROUP BY 1),
sizes AS (SELECT c, count(*) AS sz FROM firsts GROUP BY 1),
act AS (SELECT f.c, om.m - f.c AS k, count(*) AS n_active FROM om JOIN firsts f USING (person_id)
        WHERE om.m - f.c BETWEEN 0 AND 35 GROUP BY 1, 2)
SELECT printf('%04d-%02d', c // 12, c % 12 + 1) AS cohort, CAST(k AS INT) AS k, n_active, n_active / sz AS retention
FROM act JOIN sizes USING (c)
