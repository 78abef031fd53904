SELECT bucket, object_key, max(size) AS size, max(last_modified) AS last_modified FROM object_listing GROUP BY 1, 2
