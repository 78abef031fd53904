WITH v AS (SELECT DISTINCT date AS value_text FROM tv_listings),
p AS (
  SELECT value_text,
    CASE WHEN regexp_full_match(value_text, '[0-9]{8}') THEN CAST(try_strptime(value_text, '%Y%m%d') AS DATE) END AS d
  FROM v
),
r AS (
  SELECT value_text,
    CASE WHEN value_text IS NULL OR regexp_full_match(value_text, '\s*') THEN 'missing'
         WHEN d IS NULL THEN 'unparseable'
         WHEN d - DATE '2024-12-31' < -43614 OR d - DATE '2024-12-31' > 30 THEN 'out_of_range' END AS reason
  FROM p
)
SELECT value_text, value_text AS value, reason, CASE WHEN reason IS NOT NULL THEN 'kept' END AS action FROM r
