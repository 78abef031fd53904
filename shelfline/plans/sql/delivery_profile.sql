WITH {eligible}, {verdicts},
valid AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS d
  FROM elig WHERE brand = 'Veltrona'
),
stats AS (
  SELECT source_key, count(DISTINCT row(brand, resolution, size, selling_price, original_price, os, rating, date)) AS unique_rows,
    min(d) AS min_date, max(d) AS max_date, count(*) FILTER (WHERE d IS NOT NULL AND d <> day_date) AS off_day_rows
  FROM valid GROUP BY source_key
)
SELECT v.source_key, v.day, v.file, v.brand_rows, coalesce(s.unique_rows, 0) AS unique_rows, s.min_date, s.max_date,
  coalesce(s.off_day_rows, 0) AS off_day_rows, v.malformed_rows, v.reason IS NULL AS admitted, v.reason
FROM verdicts v LEFT JOIN stats s USING (source_key)
