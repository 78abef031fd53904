WITH {eligible}, {verdicts}, {published},
f AS (
  SELECT day, file, 'selling_price' AS field, {num_reason:selling_price} AS reason FROM published
  UNION ALL SELECT day, file, 'original_price', {num_reason:original_price} FROM published
  UNION ALL SELECT day, file, 'size', {num_reason:size} FROM published
  UNION ALL SELECT day, file, 'rating', {num_reason:rating} FROM published
  UNION ALL SELECT day, file, 'date', {date_reason:date} FROM published
)
SELECT day, file, field, reason,
  CASE WHEN field = 'date' THEN 'kept' WHEN reason = 'precision' THEN 'rounded' ELSE 'defaulted' END AS action,
  count(*) AS cells
FROM f WHERE reason IS NOT NULL GROUP BY day, file, field, reason
