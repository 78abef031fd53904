WITH {partition_entries},
sets AS (
  SELECT bucket, object_key, list_sort(list(name || '=' || value)) AS entry_set,
    map_from_entries(list({'key': name, 'value': value})) AS partition
  FROM last_named WHERE value <> '' GROUP BY bucket, object_key
),
keyed AS (
  SELECT o.bucket, o.pieces[1] AS "table", coalesce(s.entry_set, []) AS entry_set,
    coalesce(s.partition, MAP {}) AS partition, o.size, o.last_modified
  FROM objects o LEFT JOIN sets s USING (bucket, object_key)
)
SELECT bucket, "table", any_value(partition) AS partition, sum(size) AS size, count(*) AS objects,
  max(last_modified) AS last_modified
FROM keyed GROUP BY bucket, "table", entry_set
