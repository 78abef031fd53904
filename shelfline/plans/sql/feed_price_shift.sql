WITH {eligible},
p AS (
  SELECT regexp_replace(regexp_extract(source_key, '[^/]*$'), '_[0-9].*$', '') AS feed,
    substr(day, 1, 4) || '-' || substr(day, 5, 2) AS month, {num_value:selling_price} AS price
  FROM elig WHERE coalesce({num_reason:selling_price}, 'precision') = 'precision'
),
m AS (
  SELECT feed, month, count(*) AS listings, lag(month) OVER w AS previous_month, lag(count(*)) OVER w AS previous_listings
  FROM p GROUP BY feed, month WINDOW w AS (PARTITION BY feed ORDER BY month)
),
c AS (SELECT feed, month, price, count(*) AS n FROM p GROUP BY ALL),
points AS (
  SELECT DISTINCT m.feed, m.month, m.previous_month, c.price
  FROM m JOIN c ON c.feed = m.feed AND c.month IN (m.month, m.previous_month) WHERE m.previous_month IS NOT NULL
),
shares AS (
  SELECT q.feed, q.month, q.price,
    sum(c.n) FILTER (c.month = q.month) AS below, sum(c.n) FILTER (c.month = q.previous_month) AS below_before
  FROM points q JOIN c ON c.feed = q.feed AND c.month IN (q.month, q.previous_month) AND c.price <= q.price GROUP BY ALL
)
SELECT m.feed, m.month, m.previous_month, m.listings, m.previous_listings,
  max(abs(coalesce(below, 0) / m.listings - coalesce(below_before, 0) / m.previous_listings)) AS shift
FROM shares s JOIN m ON m.feed = s.feed AND m.month = s.month GROUP BY ALL
