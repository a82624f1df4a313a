-- Data files of the storage tree: not directories, not empty, no hidden component.
SELECT path, regexp_extract(path, '[^/]*$') AS name, length FROM file_status WHERE NOT is_dir AND length > 0 AND NOT regexp_matches(path, '(^|/)[_.]')
