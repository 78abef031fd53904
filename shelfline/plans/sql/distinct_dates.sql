WITH {eligible}
SELECT source_key, date, count(*) AS rows FROM elig WHERE brand = 'Veltrona' GROUP BY 1, 2
