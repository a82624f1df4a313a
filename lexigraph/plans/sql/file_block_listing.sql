-- Every non-directory entry with its block count and block hosts.
SELECT path, regexp_extract(path, '[^/]*$') AS name, length, replication,
       coalesce(len(blocks), 0)::INTEGER AS block_count,
       coalesce(list_transform(list_sort(blocks), lambda b: coalesce(array_to_string(b.hosts, '-'), '')), []::VARCHAR[]) AS block_hosts
FROM file_status WHERE NOT is_dir
