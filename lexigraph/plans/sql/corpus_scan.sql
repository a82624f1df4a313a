-- Valid corpus lines split into id and text after trimming characters up to U+0020.
WITH lines AS (
  SELECT file_name, line_no, any_value(value) AS value FROM corpus_lines GROUP BY file_name, line_no
), f AS (
  SELECT file_name, line_no, string_split(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)) AS f
  FROM lines
)
SELECT file_name, line_no,
       regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS doc_id,
       regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text
FROM f WHERE len(f) >= 2
