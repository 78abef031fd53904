WITH r AS (
  SELECT *, regexp_replace(field, '^\s+|\s+$', '', 'g') AS f,
    row_number() OVER (PARTITION BY rule_set, regexp_replace(field, '^\s+|\s+$', '', 'g') ORDER BY rule_id) AS rk
  FROM quality_rules
),
p AS (
  SELECT rule_set, rule_id, 'unknown_rule_type' AS problem FROM r WHERE rule_type IS NULL OR rule_type NOT IN ('Number', 'Date')
  UNION ALL SELECT rule_set, rule_id, 'unknown_field' FROM r WHERE rule_type IN ('Number', 'Date')
    AND f NOT IN ('Brand', 'Resolution', 'Size', 'Selling Price', 'Original Price', 'Operating System', 'Rating', 'date')
  UNION ALL SELECT rule_set, rule_id, 'duplicate_field' FROM r WHERE rule_type IN ('Number', 'Date') AND rk > 1
  UNION ALL SELECT rule_set, rule_id, 'missing_params' FROM r WHERE rule_type IN ('Number', 'Date') AND (params IS NULL
    OR (rule_type = 'Number' AND (params.decimal_places IS NULL OR params.minimum_value IS NULL OR params.maximum_value IS NULL
        OR params.fallback_mode IS NULL OR (params.fallback_mode = 'use_default' AND params.default_value IS NULL)))
    OR (rule_type = 'Date' AND (params.date_format IS NULL OR params.range_check IS NULL OR params.range_minimum IS NULL
        OR params.range_maximum IS NULL OR params.fallback_mode IS NULL)))
  UNION ALL SELECT rule_set, rule_id, 'unknown_fallback' FROM r WHERE rule_type IN ('Number', 'Date')
    AND params.fallback_mode NOT IN ('use_default', 'do_not_replace', 'quarantine')
  UNION ALL SELECT rule_set, rule_id, 'bad_date_format' FROM r WHERE rule_type = 'Date'
    AND regexp_matches(params.date_format, '%([^Ymd]|$)')
  UNION ALL SELECT rule_set, rule_id, 'bad_range' FROM r WHERE (rule_type = 'Number' AND params.minimum_value > params.maximum_value)
    OR (rule_type = 'Date' AND params.range_minimum > params.range_maximum)
)
SELECT rule_set, rule_id, problem FROM p
