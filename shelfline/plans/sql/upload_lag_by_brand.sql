WITH {eligible},
o AS (SELECT object_key, max(last_modified) AS uploaded FROM object_listing WHERE bucket = 'tvfeed-landing-qx7' GROUP BY 1),
b AS (
  SELECT source_key, day, day_date, brand FROM elig
  WHERE brand IS NOT NULL AND source_key NOT IN (SELECT source_key FROM elig WHERE n_fields <> 8)
  GROUP BY source_key, day, day_date, brand
  HAVING count(*) FILTER (WHERE date <> '' AND (NOT regexp_full_match(date, '[0-9]{8}') OR try_strptime(date, '%Y%m%d') IS NULL)) = 0
),
late AS (
  SELECT brand, substr(day, 1, 4) || '-' || substr(day, 5, 2) AS month,
    CAST(CAST(timezone('UTC', uploaded) AS DATE) - day_date AS INTEGER) AS days_late
  FROM b JOIN o ON object_key = source_key
)
SELECT brand, month, days_late, count(*) AS files,
  sum(count(*)) OVER (PARTITION BY brand, month ORDER BY days_late) / sum(count(*)) OVER (PARTITION BY brand, month) AS share_within
FROM late GROUP BY brand, month, days_late
