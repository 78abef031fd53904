WITH {eligible}
SELECT day, brand, count(*) AS rows, count(DISTINCT source_key) AS files FROM elig GROUP BY day, brand
