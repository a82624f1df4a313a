-- Document ids on two or more valid corpus lines, with their files.
WITH lines AS (
  SELECT file_name, line_no, any_value(value) AS value FROM corpus_lines GROUP BY file_name, line_no
), f AS (
  SELECT file_name, string_split(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)) AS f FROM lines
), docs AS (
  SELECT file_name, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS doc_id FROM f WHERE len(f) >= 2
)
SELECT doc_id, count(*)::BIGINT AS n_lines, list_sort(list(DISTINCT file_name)) AS files
FROM docs GROUP BY doc_id HAVING count(*) >= 2
