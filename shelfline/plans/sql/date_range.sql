WITH {eligible},
valid AS (
  SELECT source_key, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS d FROM elig
  WHERE brand = 'Veltrona' AND regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
)
SELECT source_key, strftime(min(d), '%Y-%m-%d') AS min_date, strftime(max(d), '%Y-%m-%d') AS max_date
FROM valid GROUP BY source_key
