WITH {eligible}, {verdicts}, {published}
SELECT resolution, {num_value:size} AS size, count(*) AS listings, min({num_value:selling_price}) AS min_price,
  max({num_value:selling_price}) AS max_price, avg({num_value:selling_price}) AS avg_price
FROM published
WHERE coalesce({num_reason:size}, 'precision') = 'precision' AND coalesce({num_reason:selling_price}, 'precision') = 'precision'
GROUP BY 1, 2
