SELECT object_key, substr(object_key, 5) AS relative_key, max(size) AS size, max(last_modified) AS last_modified
FROM object_listing
WHERE bucket = 'tvfeed-landing-qx7' AND starts_with(object_key, '2024') AND ends_with(object_key, '.csv')
GROUP BY object_key
