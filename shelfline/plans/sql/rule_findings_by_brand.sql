WITH {eligible},
f AS (
  SELECT brand, 'selling_price' AS field, {num_reason:selling_price} AS reason FROM elig
  UNION ALL SELECT brand, 'original_price', {num_reason:original_price} FROM elig
  UNION ALL SELECT brand, 'size', {num_reason:size} FROM elig
  UNION ALL SELECT brand, 'rating', {num_reason:rating} FROM elig
  UNION ALL SELECT brand, 'date', {date_reason:date} FROM elig
),
totals AS (SELECT brand, count(*) AS rows FROM elig GROUP BY brand)
SELECT f.brand, f.field, f.reason, count(*) AS cells, any_value(t.rows) AS rows
FROM f JOIN totals t ON f.brand IS NOT DISTINCT FROM t.brand
WHERE f.reason IS NOT NULL GROUP BY f.brand, f.field, f.reason
