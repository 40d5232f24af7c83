-- Landed objects a landing run keeps: top-level names ending in .csv.
SELECT object_key, name, size_bytes FROM landed_objects
WHERE suffix(name, '.csv') AND strpos(name, '/') = 0
