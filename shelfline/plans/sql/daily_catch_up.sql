WITH elig AS (
  SELECT *,
    CASE WHEN strpos(source_key, '/') > 0 THEN substr(source_key, strpos(source_key, '/') + 1) END AS file,
    CAST(try_strptime(day, '%Y%m%d') AS DATE) AS day_date
  FROM (SELECT *, split_part(source_key, '/', 1) AS day FROM tv_listings)
  WHERE ends_with(source_key, '.csv') AND regexp_full_match(day, '[0-9]{8}')
    AND CAST(try_strptime(day, '%Y%m%d') AS DATE) BETWEEN DATE '2024-12-01' - 2500 AND DATE '2024-12-31'
), {verdicts}, {published}
SELECT brand, resolution, size, selling_price, original_price, os, rating, date, day, file FROM published
