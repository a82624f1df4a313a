-- Number of valid corpus lines.
WITH lines AS (
  SELECT file_name, line_no, any_value(value) AS value FROM corpus_lines GROUP BY file_name, line_no
)
SELECT count(*)::BIGINT AS n_docs FROM lines
WHERE len(string_split(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9))) >= 2
