WITH {eligible}, {verdicts}, {published}
SELECT day, file, brand, resolution, size, selling_price, original_price, os, rating, date,
  coalesce({num_reason:size} IN ('missing', 'unparseable', 'out_of_range'), false)
  OR coalesce({num_reason:selling_price} IN ('missing', 'unparseable', 'out_of_range'), false)
  OR coalesce({num_reason:original_price} IN ('missing', 'unparseable', 'out_of_range'), false)
  OR coalesce({num_reason:rating} IN ('missing', 'unparseable', 'out_of_range'), false)
  OR {date_reason:date} IS NOT NULL AS quarantined
FROM published
