, rv AS (
  SELECT review_id, order_id, CASE WHEN score BETWEEN 1 AND 5 THEN score END AS score, created_ts, answered_ts,
         coalesce(length(nullif(regexp_replace(regexp_replace(message, '\r\n?', chr(10), 'g'), '^\s+|\s+$', '', 'g'), '')), 0) AS n_chars
  FROM reviews),
one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id, order_id
                   ORDER BY answered_ts DESC NULLS LAST, n_chars DESC, created_ts DESC NULLS LAST, score DESC NULLS LAST) AS rn
                 FROM rv) WHERE rn = 1),
h AS (SELECT score, date_diff('microsecond', created_ts, answered_ts) / 3600000000.0 AS hours
      FROM one WHERE score IS NOT NULL AND answered_ts IS NOT NULL),
rk AS (SELECT score, hours, row_number() OVER (PARTITION BY score ORDER BY hours) AS rn,
              count(*) OVER (PARTITION BY score) AS n FROM h)
SELECT score, n, min(hours) FILTER (WHERE rn * 2 >= n) AS p50_hours, min(hours) FILTER (WHERE rn * 10 >= 9 * n) AS p90_hours,
       avg(CASE WHEN hours <= 24 THEN 1.0 ELSE 0.0 END) AS within_day
FROM rk GROUP BY score, n
