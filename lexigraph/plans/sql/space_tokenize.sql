-- Every word occurrence of every distinct text line with its 0-based position.
WITH lines AS (
  SELECT file_name, line_no, any_value(value) AS value FROM text_lines GROUP BY file_name, line_no
), split AS (
  SELECT file_name, line_no,
         CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS w
  FROM lines
)
SELECT file_name, line_no, unnest(range(len(w)))::INTEGER AS pos, unnest(w) AS word FROM split
