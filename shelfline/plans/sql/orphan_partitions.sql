WITH c AS (
  SELECT table_name, day, location,
    CASE WHEN ends_with(location, '/') THEN location ELSE location || '/' END AS loc
  FROM catalog_partitions WHERE table_name IN (SELECT table_name FROM ingest_targets)
),
urls AS (SELECT DISTINCT 's3://' || bucket || '/' || object_key AS url FROM object_listing)
SELECT table_name, day, location FROM c
WHERE NOT EXISTS (SELECT 1 FROM urls u WHERE starts_with(u.url, c.loc))
