SELECT date_text, parsed, strftime(parsed, '%Y-%m-%d') AS iso, strftime(parsed, '%Y%m%d') AS compact
FROM (
  SELECT date AS date_text,
    CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS parsed
  FROM (SELECT DISTINCT date FROM tv_listings WHERE date IS NOT NULL)
)
