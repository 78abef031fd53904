WITH {eligible}, {verdicts},
admitted AS (SELECT DISTINCT CAST(strptime(day, '%Y%m%d') AS DATE) AS day FROM verdicts WHERE reason IS NULL),
cal AS (SELECT CAST(unnest(generate_series(DATE '2024-12-31' - 2500, DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT c.day, (SELECT max(a.day) FROM admitted a WHERE a.day < c.day) AS previous_day
FROM cal c WHERE c.day NOT IN (SELECT day FROM admitted)
