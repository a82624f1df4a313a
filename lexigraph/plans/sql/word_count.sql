-- Occurrences of each single-space-separated word over distinct text lines.
WITH lines AS (
  SELECT file_name, line_no, any_value(value) AS value FROM text_lines GROUP BY file_name, line_no
), words AS (
  SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM lines
)
SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word
