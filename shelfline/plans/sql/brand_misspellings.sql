WITH b AS (
  SELECT lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS name, count(*) AS rows
  FROM tv_listings WHERE brand IS NOT NULL GROUP BY 1 HAVING name <> ''
)
SELECT a.name, u.name AS usual_name, levenshtein(a.name, u.name) AS edits, a.rows, u.rows AS usual_rows
FROM b a JOIN b u ON a.name <> u.name AND (u.rows > a.rows OR (u.rows = a.rows AND u.name < a.name))
WHERE levenshtein(a.name, u.name) <= 2
