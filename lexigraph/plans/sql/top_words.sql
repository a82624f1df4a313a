-- The 100 most frequent words, ties by word bytes.
WITH lines AS (
  SELECT file_name, line_no, any_value(value) AS value FROM text_lines GROUP BY file_name, line_no
), words AS (
  SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM lines
), counts AS (SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word),
ranked AS (SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank_pos, word, n FROM counts)
SELECT rank_pos, word, n FROM ranked WHERE rank_pos <= 100
