WITH {eligible}, {verdicts}, {published}
SELECT day, resolution, {num_value:size} AS size, min({num_value:selling_price}) AS min_price, count(*) AS listings
FROM published
WHERE coalesce({num_reason:size}, 'precision') = 'precision' AND coalesce({num_reason:selling_price}, 'precision') = 'precision'
GROUP BY 1, 2, 3
