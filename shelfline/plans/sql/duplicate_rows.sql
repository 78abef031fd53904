WITH {eligible}
SELECT source_key, brand, resolution, size, selling_price, original_price, os, rating, date, count(*) AS copies
FROM elig GROUP BY ALL HAVING count(*) >= 2
