WITH b AS (
  SELECT brand, count(*) AS rows, lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS canonical
  FROM tv_listings WHERE brand IS NOT NULL GROUP BY brand
)
SELECT brand, canonical, rows FROM b
WHERE canonical <> '' AND canonical IN (SELECT canonical FROM b GROUP BY canonical HAVING count(*) >= 2)
