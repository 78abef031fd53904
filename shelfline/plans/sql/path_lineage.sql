SELECT source_key, split_part(source_key, '/', 1) AS day,
  CASE WHEN strpos(source_key, '/') > 0 THEN substr(source_key, strpos(source_key, '/') + 1) END AS file,
  CASE WHEN strpos(source_key, '/') > 0 THEN 'day=' || split_part(source_key, '/', 1) || '/' || substr(source_key, strpos(source_key, '/') + 1) END AS target_key
FROM (SELECT DISTINCT source_key FROM tv_listings)
