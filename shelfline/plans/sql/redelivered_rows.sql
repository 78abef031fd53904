WITH {eligible}
SELECT brand, resolution, size, selling_price, original_price, os, rating, date,
  count(DISTINCT source_key) AS files, min(day) AS first_day, max(day) AS last_day
FROM elig GROUP BY brand, resolution, size, selling_price, original_price, os, rating, date
HAVING count(DISTINCT source_key) >= 2
