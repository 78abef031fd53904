WITH {eligible}, {verdicts}, {published},
stored AS (
  SELECT DISTINCT object_key, regexp_extract(substr(object_key, length('Veltrona-data/') + 1), '^day=([^/]+)/', 1) AS day
  FROM object_listing WHERE bucket = 'tvfeed-curated-qx7' AND starts_with(object_key, 'Veltrona-data/')
)
SELECT day, count(*) AS objects FROM stored
WHERE day <> '' AND regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL
  AND CAST(try_strptime(day, '%Y%m%d') AS DATE) BETWEEN DATE '2024-12-31' - 2500 AND DATE '2024-12-31'
  AND day NOT IN (SELECT day FROM published)
GROUP BY day
