WITH t AS (
  SELECT target_id, table_name, split_part(substr(destination_root, 6), '/', 1) AS bucket,
    substr(substr(destination_root, 6), strpos(substr(destination_root, 6), '/') + 1) || '/' AS p
  FROM ingest_targets
),
stored AS (
  SELECT DISTINCT t.target_id, t.table_name, t.bucket, t.p,
    regexp_extract(substr(o.object_key, length(t.p) + 1), '^day=([^/]+)/', 1) AS day
  FROM t JOIN object_listing o ON o.bucket = t.bucket AND starts_with(o.object_key, t.p)
)
SELECT target_id, table_name, day, 's3://' || bucket || '/' || p || 'day=' || day || '/' AS location
FROM stored s
WHERE day <> '' AND NOT EXISTS (
  SELECT 1 FROM catalog_partitions c WHERE c.table_name = s.table_name AND c.day = s.day)
