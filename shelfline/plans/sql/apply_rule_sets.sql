WITH {targets},
cells AS (
  SELECT p.target_id, p.day, p.file, q.rule_type, q.params,
    CASE regexp_replace(q.field, '^\s+|\s+$', '', 'g') WHEN 'Selling Price' THEN 'selling_price' WHEN 'Original Price' THEN 'original_price'
      WHEN 'Size' THEN 'size' WHEN 'Rating' THEN 'rating' WHEN 'date' THEN 'date' END AS field,
    CASE regexp_replace(q.field, '^\s+|\s+$', '', 'g') WHEN 'Selling Price' THEN p.selling_price WHEN 'Original Price' THEN p.original_price
      WHEN 'Size' THEN p.size WHEN 'Rating' THEN p.rating WHEN 'date' THEN p.date END AS v
  FROM pub p JOIN quality_rules q ON q.rule_set = p.rule_set
),
num AS (
  SELECT *,
    CASE params.decimal_places
      WHEN 0 THEN CAST(round_even(x, 0) AS DECIMAL(38,18)) WHEN 1 THEN CAST(round_even(x, 1) AS DECIMAL(38,18))
      WHEN 2 THEN CAST(round_even(x, 2) AS DECIMAL(38,18)) WHEN 3 THEN CAST(round_even(x, 3) AS DECIMAL(38,18))
      WHEN 4 THEN CAST(round_even(x, 4) AS DECIMAL(38,18)) END AS rx
  FROM (
    SELECT *, TRY_CAST(t AS DECIMAL(38,18)) AS x
    FROM (SELECT *, regexp_replace(v, '^\s+|\s+$', '', 'g') AS t FROM cells WHERE rule_type = 'Number')
  )
),
num_r AS (
  SELECT target_id, day, file, field, params,
    CASE WHEN v IS NULL OR t = '' THEN 'missing'
         WHEN NOT regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'unparseable'
         WHEN x IS NULL
           OR (CASE WHEN params.fix_decimal_places THEN rx ELSE x END) < params.minimum_value
           OR (CASE WHEN params.fix_decimal_places THEN rx ELSE x END) > params.maximum_value THEN 'out_of_range'
         WHEN rx <> x THEN 'precision' END AS reason
  FROM num
),
dates AS (
  SELECT *,
    CASE WHEN regexp_full_match(v, replace(replace(replace(params.date_format, '%Y', '[0-9]{4}'), '%m', '[0-9]{2}'), '%d', '[0-9]{2}'))
      THEN CAST(CASE params.date_format
        WHEN '%Y%m%d' THEN try_strptime(v, '%Y%m%d') WHEN '%Y-%m-%d' THEN try_strptime(v, '%Y-%m-%d')
        WHEN '%Y/%m/%d' THEN try_strptime(v, '%Y/%m/%d') WHEN '%d/%m/%Y' THEN try_strptime(v, '%d/%m/%Y')
        WHEN '%m/%d/%Y' THEN try_strptime(v, '%m/%d/%Y') END AS DATE) END AS d
  FROM cells WHERE rule_type = 'Date'
),
dat AS (
  SELECT target_id, day, file, field, params,
    CASE WHEN v IS NULL OR regexp_full_match(v, '\s*') THEN 'missing'
         WHEN d IS NULL THEN 'unparseable'
         WHEN d - DATE '2024-12-31' < params.range_minimum OR d - DATE '2024-12-31' > params.range_maximum THEN 'out_of_range' END AS reason
  FROM dates
),
found AS (
  SELECT target_id, day, file, field, reason,
    CASE WHEN reason = 'precision' AND params.fix_decimal_places THEN 'rounded'
         WHEN params.fallback_mode = 'use_default' THEN 'defaulted'
         WHEN params.fallback_mode = 'do_not_replace' THEN 'kept' ELSE 'quarantined' END AS action
  FROM num_r WHERE reason IS NOT NULL
  UNION ALL
  SELECT target_id, day, file, field, reason,
    CASE WHEN params.fallback_mode = 'use_default' THEN 'defaulted'
         WHEN params.fallback_mode = 'do_not_replace' THEN 'kept' ELSE 'quarantined' END
  FROM dat WHERE reason IS NOT NULL
)
SELECT target_id, day, file, field, reason, any_value(action) AS action, count(*) AS cells
FROM found GROUP BY target_id, day, file, field, reason
