-- Every corpus line with its verdict and the reason for a rejection.
WITH lines AS (
  SELECT file_name, line_no, any_value(value) AS value FROM corpus_lines GROUP BY file_name, line_no
), t AS (
  SELECT file_name, line_no, value, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM lines
)
SELECT file_name, line_no, value, len(string_split(t, chr(9))) >= 2 AS is_valid,
       CASE WHEN len(string_split(t, chr(9))) >= 2 THEN NULL WHEN t = '' THEN 'empty' ELSE 'one field' END AS reason
FROM t
