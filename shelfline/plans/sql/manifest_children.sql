WITH first_input AS (
  SELECT loc_id, allow_double_slash, children,
    CASE WHEN location IS NOT NULL THEN regexp_replace(location, '^\s+', '')
         WHEN bucket IS NOT NULL THEN 's3://' || bucket || '/' || coalesce(object_key, '') END AS text
  FROM location_manifest WHERE children IS NOT NULL
),
loc_input AS (SELECT loc_id, allow_double_slash, text FROM first_input), {locations},
joined AS (
  SELECT f.loc_id, f.allow_double_slash,
    l.url || CASE WHEN ends_with(l.url, '/') THEN '' ELSE '/' END || array_to_string(f.children, '/') AS text
  FROM first_input f JOIN located l USING (loc_id) WHERE l.reason IS NULL
)
SELECT loc_id, url, reason FROM (
  WITH loc_input AS (SELECT loc_id, allow_double_slash, text FROM joined), {locations}
  SELECT * FROM located
)
