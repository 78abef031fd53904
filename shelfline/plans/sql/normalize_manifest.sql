WITH loc_input AS (
  SELECT loc_id, allow_double_slash,
    CASE WHEN location IS NOT NULL THEN regexp_replace(location, '^\s+', '')
         WHEN bucket IS NOT NULL THEN 's3://' || bucket || '/' || coalesce(object_key, '') END AS text
  FROM location_manifest
), {locations}
SELECT loc_id, url, bucket, key, prefix, file, reason FROM located
