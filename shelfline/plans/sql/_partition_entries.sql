-- Per distinct object: table, file and partition entries (name, value) of
-- its middle key pieces, the last value kept for a repeated name.
objects AS (
  SELECT bucket, object_key, max(size) AS size, max(last_modified) AS last_modified,
    string_split(object_key, '/') AS pieces
  FROM object_listing GROUP BY bucket, object_key
),
pieces AS (
  SELECT o.bucket, o.object_key, u.i - 2 AS pos, u.piece
  FROM objects o, unnest(o.pieces) WITH ORDINALITY AS u(piece, i)
  WHERE u.i > 1 AND u.i < len(o.pieces)
),
named AS (
  SELECT bucket, object_key, pos,
    CASE WHEN strpos(piece, '=') > 0 THEN split_part(piece, '=', 1) ELSE 'partition_' || pos END AS name,
    CASE WHEN strpos(piece, '=') > 0 THEN split_part(piece, '=', 2) ELSE piece END AS value
  FROM pieces
),
last_named AS (
  SELECT bucket, object_key, name, arg_max(value, pos) AS value FROM named GROUP BY bucket, object_key, name
)
