WITH {targets},
c AS (SELECT *, lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS form FROM el),
ok AS (
  SELECT source_key, form FROM c
  WHERE form IS NOT NULL AND source_key IN (SELECT source_key FROM files WHERE malformed = 0)
  GROUP BY source_key, form
  HAVING count(*) FILTER (WHERE date <> '' AND (NOT regexp_full_match(date, '[0-9]{8}') OR try_strptime(date, '%Y%m%d') IS NULL)) = 0
),
forms AS (SELECT target_id, lookback_days, lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS form FROM tt),
pairs AS (
  SELECT a.target_id, b.target_id AS other_target_id, form, least(a.lookback_days, b.lookback_days) AS lookback
  FROM forms a JOIN forms b USING (form) WHERE a.target_id < b.target_id
)
SELECT target_id, other_target_id, brand, resolution, size, selling_price, original_price, os, rating, date, day, file
FROM c JOIN ok USING (source_key, form) JOIN pairs USING (form) WHERE day_date >= DATE '2024-12-31' - lookback
