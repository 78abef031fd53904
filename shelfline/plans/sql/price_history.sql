WITH {eligible},
daily AS (
  SELECT brand, resolution, {num_value:size} AS size, os, day_date, min({num_value:selling_price}) AS price
  FROM elig WHERE coalesce({num_reason:size}, 'precision') = 'precision' AND coalesce({num_reason:selling_price}, 'precision') = 'precision'
  GROUP BY ALL
),
marked AS (SELECT *, price IS DISTINCT FROM lag(price) OVER w AS starts FROM daily WINDOW w AS (PARTITION BY brand, resolution, size, os ORDER BY day_date)),
numbered AS (SELECT *, sum(starts::int) OVER (PARTITION BY brand, resolution, size, os ORDER BY day_date) AS period FROM marked),
periods AS (
  SELECT brand, resolution, size, os, period, min(day_date) AS valid_from, any_value(price) AS price, count(*) AS priced_days
  FROM numbered GROUP BY brand, resolution, size, os, period
)
SELECT brand, resolution, size, os, valid_from,
  lead(valid_from) OVER (PARTITION BY brand, resolution, size, os ORDER BY valid_from) - 1 AS valid_to, price, priced_days
FROM periods
