SELECT source_key, n_fields, count(*) AS lines FROM tv_listings WHERE n_fields <> 8 GROUP BY 1, 2
