WITH v AS (
  SELECT 'size' AS field, size AS value_text FROM tv_listings
  UNION SELECT 'selling_price', selling_price FROM tv_listings
  UNION SELECT 'original_price', original_price FROM tv_listings
  UNION SELECT 'rating', rating FROM tv_listings
),
p AS (
  SELECT field, value_text, t, regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AS numeric,
    TRY_CAST(t AS DECIMAL(38,18)) AS x
  FROM (SELECT *, regexp_replace(value_text, '^\s+|\s+$', '', 'g') AS t FROM v)
),
r AS (
  SELECT *,
    CASE WHEN value_text IS NULL OR t = '' THEN 'missing'
         WHEN NOT numeric THEN 'unparseable'
         WHEN x IS NULL OR x < 0 OR x > 86400000 THEN 'out_of_range'
         WHEN round_even(x, 0) <> x THEN 'precision' END AS reason
  FROM p
)
SELECT field, value_text, CASE WHEN reason IS NULL THEN CAST(x AS BIGINT) ELSE 0 END AS value, reason,
  CASE WHEN reason IS NOT NULL THEN 'defaulted' END AS action
FROM r
