-- Replicas, bytes and files held by each storage host.
WITH blocks AS (
  SELECT path, unnest(range(len(blocks))) AS block, unnest(blocks) AS b FROM file_status WHERE NOT is_dir AND blocks IS NOT NULL
), replicas AS (
  SELECT DISTINCT path, block, b.length AS length, unnest(b.hosts) AS host FROM blocks
)
SELECT host, count(*)::BIGINT AS replicas, sum(length)::BIGINT AS bytes, count(DISTINCT path)::BIGINT AS files
FROM replicas WHERE host IS NOT NULL AND host <> '' GROUP BY host
