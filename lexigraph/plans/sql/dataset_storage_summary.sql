-- Data files, bytes and newest change of each dataset under /data.
SELECT regexp_extract(path, '^/data/([^/]+)', 1) AS dataset, count(*)::BIGINT AS files, sum(length)::BIGINT AS bytes,
       max(modified_at) AS last_modified
FROM file_status WHERE NOT is_dir AND length > 0 AND NOT regexp_matches(path, '(^|/)[_.]') AND starts_with(path, '/data/') AND regexp_extract(path, '^/data/([^/]+)', 1) <> ''
GROUP BY 1
