-- The five greatest object keys, ranked upward, as audit lines.
SELECT row_number() OVER (ORDER BY object_key)::INT AS rank, object_key,
       '  - ' || object_key || ' (' || size_bytes::VARCHAR || ' bytes)' AS line
FROM (SELECT object_key, size_bytes FROM landed_objects ORDER BY object_key DESC LIMIT 5)
