WITH el AS (
  SELECT *, CAST(try_strptime(day, '%Y%m%d') AS DATE) AS day_date
  FROM (SELECT *, split_part(source_key, '/', 1) AS day FROM tv_listings)
  WHERE ends_with(source_key, '.csv') AND regexp_full_match(day, '[0-9]{8}')
    AND try_strptime(day, '%Y%m%d') IS NOT NULL AND CAST(try_strptime(day, '%Y%m%d') AS DATE) <= DATE '2024-12-31'
),
files AS (
  SELECT source_key, any_value(day_date) AS day_date, count(*) FILTER (WHERE n_fields <> 8) AS malformed
  FROM el GROUP BY source_key
),
bs AS (
  SELECT source_key, brand, count(*) AS n,
    count(*) FILTER (WHERE date IS NOT NULL AND date <> ''
      AND (NOT regexp_full_match(date, '[0-9]{8}') OR try_strptime(date, '%Y%m%d') IS NULL)) AS bad
  FROM el GROUP BY source_key, brand
),
tf AS (
  SELECT t.target_id, f.source_key, f.malformed, coalesce(bs.n, 0) AS n, coalesce(bs.bad, 0) AS bad
  FROM ingest_targets t JOIN files f ON f.day_date >= DATE '2024-12-31' - t.lookback_days
  LEFT JOIN bs ON bs.source_key = f.source_key AND bs.brand = t.brand
),
adm AS (SELECT target_id, source_key FROM tf WHERE malformed = 0 AND n > 0 AND bad = 0),
pub AS (
  SELECT a.target_id, e.* FROM adm a JOIN ingest_targets t USING (target_id)
  JOIN el e ON e.source_key = a.source_key AND e.brand = t.brand
),
stats AS (
  SELECT target_id, count(*) AS published_rows,
    count(DISTINCT row(brand, resolution, size, selling_price, original_price, os, rating, date)) AS distinct_rows,
    count(DISTINCT day) AS published_days
  FROM pub GROUP BY target_id
),
fc AS (
  SELECT target_id, count(*) FILTER (WHERE malformed = 0 AND n > 0 AND bad = 0) AS admitted_files,
    count(*) FILTER (WHERE NOT (malformed = 0 AND n > 0 AND bad = 0)) AS rejected_files
  FROM tf GROUP BY target_id
)
SELECT t.target_id, t.brand, coalesce(fc.admitted_files, 0) AS admitted_files, coalesce(fc.rejected_files, 0) AS rejected_files,
  coalesce(s.published_rows, 0) AS published_rows, coalesce(s.distinct_rows, 0) AS distinct_rows,
  coalesce(s.published_days, 0) AS published_days
FROM ingest_targets t LEFT JOIN fc USING (target_id) LEFT JOIN stats s USING (target_id)
