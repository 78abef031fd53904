-- Targets whose rule set has rules and no problem, with each target's
-- admitted files and published rows as of 2024-12-31.
el AS (
  SELECT *, CAST(try_strptime(day, '%Y%m%d') AS DATE) AS day_date,
    CASE WHEN strpos(source_key, '/') > 0 THEN substr(source_key, strpos(source_key, '/') + 1) END AS file
  FROM (SELECT *, split_part(source_key, '/', 1) AS day FROM tv_listings)
  WHERE ends_with(source_key, '.csv') AND regexp_full_match(day, '[0-9]{8}')
    AND try_strptime(day, '%Y%m%d') IS NOT NULL AND CAST(try_strptime(day, '%Y%m%d') AS DATE) <= DATE '2024-12-31'
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY rule_set, regexp_replace(field, '^\s+|\s+$', '', 'g') ORDER BY rule_id) AS rk
  FROM quality_rules
),
bad_sets AS (
  SELECT DISTINCT rule_set FROM r WHERE rule_type IS NULL OR rule_type NOT IN ('Number', 'Date')
    OR regexp_replace(field, '^\s+|\s+$', '', 'g') NOT IN ('Brand', 'Resolution', 'Size', 'Selling Price', 'Original Price', 'Operating System', 'Rating', 'date')
    OR rk > 1 OR params IS NULL
    OR (rule_type = 'Number' AND (params.decimal_places IS NULL OR params.minimum_value IS NULL OR params.maximum_value IS NULL
        OR params.fallback_mode IS NULL OR (params.fallback_mode = 'use_default' AND params.default_value IS NULL)
        OR params.minimum_value > params.maximum_value))
    OR (rule_type = 'Date' AND (params.date_format IS NULL OR params.range_check IS NULL OR params.range_minimum IS NULL
        OR params.range_maximum IS NULL OR params.fallback_mode IS NULL OR regexp_matches(params.date_format, '%([^Ymd]|$)')
        OR params.range_minimum > params.range_maximum))
    OR params.fallback_mode NOT IN ('use_default', 'do_not_replace', 'quarantine')
),
tt AS (
  SELECT * FROM ingest_targets
  WHERE rule_set IN (SELECT rule_set FROM quality_rules) AND rule_set NOT IN (SELECT rule_set FROM bad_sets)
),
files AS (SELECT source_key, any_value(day_date) AS day_date, count(*) FILTER (WHERE n_fields <> 8) AS malformed FROM el GROUP BY 1),
bs AS (
  SELECT source_key, brand, count(*) AS n,
    count(*) FILTER (WHERE date IS NOT NULL AND date <> ''
      AND (NOT regexp_full_match(date, '[0-9]{8}') OR try_strptime(date, '%Y%m%d') IS NULL)) AS bad
  FROM el GROUP BY source_key, brand
),
adm AS (
  SELECT t.target_id, f.source_key FROM tt t
  JOIN files f ON f.day_date >= DATE '2024-12-31' - t.lookback_days
  JOIN bs ON bs.source_key = f.source_key AND bs.brand = t.brand
  WHERE f.malformed = 0 AND bs.n > 0 AND bs.bad = 0
),
pub AS (
  SELECT a.target_id, t.table_name, t.rule_set, e.* FROM adm a JOIN tt t USING (target_id)
  JOIN el e ON e.source_key = a.source_key AND e.brand = t.brand
)
