WITH o AS (
  SELECT object_key, max(last_modified) AS last_modified FROM object_listing WHERE bucket = 'tvfeed-landing-qx7' GROUP BY 1
),
e AS (
  SELECT object_key, split_part(object_key, '/', 1) AS day, last_modified,
    CAST(try_strptime(split_part(object_key, '/', 1), '%Y%m%d') AS DATE) AS d
  FROM o WHERE ends_with(object_key, '.csv') AND regexp_full_match(split_part(object_key, '/', 1), '[0-9]{8}')
)
SELECT object_key, day, last_modified, CAST(CAST(timezone('UTC', last_modified) AS DATE) - d AS INTEGER) AS days_late
FROM e WHERE d BETWEEN DATE '2024-12-31' - 2500 AND DATE '2024-12-31'
  AND CAST(timezone('UTC', last_modified) AS DATE) - d >= 2
