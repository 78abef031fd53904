WITH {eligible}, {verdicts}, {published}
SELECT day, file, brand, resolution, {num_value:size} AS size, {num_value:selling_price} AS selling_price,
  {num_value:original_price} AS original_price, os, {num_value:rating} AS rating, date,
  list_filter([
    CASE WHEN {num_reason:selling_price} IS NOT NULL THEN {'field': 'selling_price', 'reason': {num_reason:selling_price}, 'action': CASE WHEN {num_reason:selling_price} = 'precision' THEN 'rounded' ELSE 'defaulted' END} END,
    CASE WHEN {num_reason:original_price} IS NOT NULL THEN {'field': 'original_price', 'reason': {num_reason:original_price}, 'action': CASE WHEN {num_reason:original_price} = 'precision' THEN 'rounded' ELSE 'defaulted' END} END,
    CASE WHEN {num_reason:size} IS NOT NULL THEN {'field': 'size', 'reason': {num_reason:size}, 'action': CASE WHEN {num_reason:size} = 'precision' THEN 'rounded' ELSE 'defaulted' END} END,
    CASE WHEN {num_reason:rating} IS NOT NULL THEN {'field': 'rating', 'reason': {num_reason:rating}, 'action': CASE WHEN {num_reason:rating} = 'precision' THEN 'rounded' ELSE 'defaulted' END} END,
    CASE WHEN {date_reason:date} IS NOT NULL THEN {'field': 'date', 'reason': {date_reason:date}, 'action': 'kept'} END
  ], lambda x: x IS NOT NULL) AS findings
FROM published
