verdicts AS (
  SELECT source_key, day, file, malformed_rows, brand_rows, bad_date_rows,
    CASE WHEN malformed_rows > 0 THEN 'malformed_row' WHEN brand_rows = 0 THEN 'no_brand_rows'
         WHEN bad_date_rows > 0 THEN 'bad_date' END AS reason
  FROM (
    SELECT source_key, day, file,
      count(*) FILTER (WHERE n_fields <> 8) AS malformed_rows,
      count(*) FILTER (WHERE brand = 'Veltrona') AS brand_rows,
      count(*) FILTER (WHERE brand = 'Veltrona' AND date IS NOT NULL AND date <> ''
        AND (NOT regexp_full_match(date, '[0-9]{8}') OR try_strptime(date, '%Y%m%d') IS NULL)) AS bad_date_rows
    FROM elig GROUP BY source_key, day, file)
)
