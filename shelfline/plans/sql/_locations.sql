-- Location parsing of {locations}(loc_id, text, allow_double_slash):
-- canonical s3 URL, bucket, key, prefix and file, or the rejection reason.
parts AS (
  SELECT loc_id, text, allow_double_slash,
    regexp_matches(text, '^[A-Za-z][A-Za-z0-9+.\-]*://') AS is_url,
    lower(regexp_extract(text, '^([A-Za-z][A-Za-z0-9+.\-]*)://(.*)$', 1)) AS scheme,
    regexp_extract(text, '^([A-Za-z][A-Za-z0-9+.\-]*)://(.*)$', 2) AS rest,
    regexp_extract(text, '^([^?#]*)', 1) AS bare
  FROM loc_input
),
auth AS (
  SELECT *, regexp_extract(rest, '^([^/?#]*)', 1) AS authority,
    regexp_replace(regexp_extract(rest, '^[^/?#]*([^?#]*)', 1), '^/', '') AS path
  FROM parts
),
hp AS (
  SELECT *, regexp_extract(authority, '([^@]*)$', 1) AS hostport, regexp_extract(authority, '^(.*)@', 1) AS userinfo,
    strpos(authority, '@') > 0 AS has_user
  FROM auth
),
h AS (
  SELECT *, lower(regexp_replace(hostport, ':[^:]*$', '')) AS host, regexp_matches(hostport, ':[0-9]+$') AS has_port,
    is_url AND scheme = 's3' AS is_s3, is_url AND scheme IN ('http', 'https') AS is_http
  FROM hp
),
bk AS (
  SELECT *,
    CASE WHEN is_s3 THEN host WHEN is_http THEN split_part(path, '/', 1) ELSE split_part(bare, '/', 1) END AS b,
    CASE WHEN is_s3 THEN path WHEN is_http THEN regexp_extract(path, '^[^/]*/(.*)$', 1)
         ELSE regexp_extract(bare, '^[^/]*/(.*)$', 1) END AS k
  FROM h
),
judged AS (
  SELECT *,
    CASE WHEN text IS NULL THEN 'no_bucket'
         WHEN is_url AND has_port THEN 'port'
         WHEN is_url AND has_user AND strpos(userinfo, ':') > 0 THEN 'password'
         WHEN is_url AND has_user THEN 'username'
         WHEN NOT is_url AND starts_with(text, '/') THEN 'leading_slash'
         WHEN is_s3 AND host = '' THEN 'no_bucket'
         WHEN is_http AND NOT (starts_with(host, 's3') AND ends_with(host, '.amazonaws.com')) THEN 'host'
         WHEN is_url AND NOT is_s3 AND NOT is_http THEN 'scheme'
         WHEN b = '' THEN 'no_bucket'
         WHEN strpos(b || '/' || k, '//') > 0 AND NOT coalesce(allow_double_slash, false) THEN 'double_slash' END AS reason
  FROM bk
),
located AS (
  SELECT loc_id,
    CASE WHEN reason IS NULL THEN 's3://' || b || '/' || k END AS url,
    CASE WHEN reason IS NULL THEN b END AS bucket,
    CASE WHEN reason IS NULL THEN nullif(k, '') END AS key,
    CASE WHEN reason IS NULL THEN nullif(regexp_extract(k, '^(.*)/[^/]*$', 1), '') END AS prefix,
    CASE WHEN reason IS NULL THEN nullif(regexp_extract(k, '([^/]*)$', 1), '') END AS file,
    reason
  FROM judged
)
