WITH {partition_entries},
maps AS (
  SELECT bucket, object_key, map_from_entries(list({'key': name, 'value': value})) AS partition
  FROM last_named GROUP BY bucket, object_key
)
SELECT o.bucket, o.object_key, o.pieces[1] AS "table", o.pieces[len(o.pieces)] AS file,
  coalesce(m.partition, MAP {}) AS partition
FROM objects o LEFT JOIN maps m USING (bucket, object_key)
