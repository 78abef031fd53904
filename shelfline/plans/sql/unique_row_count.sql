WITH {eligible}
SELECT source_key, count(*) AS rows,
  count(DISTINCT row(brand, resolution, size, selling_price, original_price, os, rating, date)) AS unique_rows
FROM elig WHERE brand = 'Veltrona' GROUP BY source_key
