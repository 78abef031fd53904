WITH {eligible}, {verdicts}, {published}
SELECT day, count(DISTINCT source_key) AS source_files, count(*) AS rows FROM published GROUP BY day
