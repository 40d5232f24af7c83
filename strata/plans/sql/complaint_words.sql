WITH r AS (SELECT DISTINCT review_id, order_id, score, message FROM reviews WHERE score BETWEEN 1 AND 5 AND message IS NOT NULL),
base AS (SELECT avg(CASE WHEN score <= 2 THEN 1.0 ELSE 0.0 END) AS share FROM r),
words AS (SELECT score, unnest(list_distinct(regexp_extract_all(nfc_normalize(lower(message)), '[\p{L}\p{M}]+'))) AS word FROM r)
SELECT word, count(*) AS n_reviews, count(*) FILTER (score <= 2) AS n_low,
       count(*) FILTER (score <= 2) / count(*) / nullif((SELECT share FROM base), 0) AS lift
FROM words GROUP BY word
