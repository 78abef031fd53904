WITH {eligible}, {verdicts}, {published}
SELECT resolution, count(*) AS listings,
  avg(({num_value:original_price} - {num_value:selling_price}) / {num_value:original_price}) AS avg_discount
FROM published
WHERE coalesce({num_reason:selling_price}, 'precision') = 'precision' AND coalesce({num_reason:original_price}, 'precision') = 'precision'
  AND {num_value:original_price} > 0
GROUP BY 1
