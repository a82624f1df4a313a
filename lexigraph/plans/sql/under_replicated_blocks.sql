-- Blocks on fewer distinct hosts than their file's replication.
SELECT path, b.offset AS offset, b.length AS length, replication,
       coalesce(len(list_distinct(list_filter(b.hosts, lambda h: h IS NOT NULL AND h <> ''))), 0)::INTEGER AS hosts
FROM (SELECT path, replication, unnest(blocks) AS b FROM file_status
      WHERE NOT is_dir AND replication IS NOT NULL AND blocks IS NOT NULL)
WHERE coalesce(len(list_distinct(list_filter(b.hosts, lambda h: h IS NOT NULL AND h <> ''))), 0) < replication
