WITH {eligible},
ok AS (
  SELECT substr(day, 1, 4) || '-' || substr(day, 5, 2) AS month, brand, resolution, {num_value:size} AS size, {num_value:selling_price} AS price
  FROM elig
  WHERE coalesce({num_reason:size}, 'precision') = 'precision' AND coalesce({num_reason:selling_price}, 'precision') = 'precision'
),
m AS (SELECT *, avg(price) OVER (PARTITION BY month, resolution, size) AS market FROM ok)
SELECT month, brand, count(*) AS listings, avg(price) AS avg_price, avg(market) AS market_price,
  avg(price) / nullif(avg(market), 0) AS price_index
FROM m GROUP BY month, brand
