WITH o AS (
  SELECT object_key, max(size) AS size FROM object_listing WHERE bucket = 'tvfeed-landing-qx7' GROUP BY 1
),
e AS (
  SELECT object_key, size,
    CASE WHEN regexp_full_match(split_part(object_key, '/', 1), '[0-9]{8}')
      THEN CAST(try_strptime(split_part(object_key, '/', 1), '%Y%m%d') AS DATE) END AS d
  FROM o
)
SELECT object_key,
  CASE WHEN ends_with(object_key, '/') THEN 'folder_marker'
       WHEN NOT ends_with(object_key, '.csv') THEN 'not_csv'
       WHEN d IS NULL THEN 'not_a_day'
       WHEN d > DATE '2024-12-31' THEN 'future'
       WHEN d < DATE '2024-12-31' - 2500 THEN 'too_old' END AS reason,
  size
FROM e
WHERE ends_with(object_key, '/') OR NOT ends_with(object_key, '.csv') OR d IS NULL
   OR d > DATE '2024-12-31' OR d < DATE '2024-12-31' - 2500
