-- Files of text_lines and corpus_lines with a line held by several rows.
WITH per_line AS (
  SELECT 'text_lines' AS source, file_name, line_no, count(*) AS c FROM text_lines GROUP BY file_name, line_no
  UNION ALL
  SELECT 'corpus_lines', file_name, line_no, count(*) FROM corpus_lines GROUP BY file_name, line_no
)
SELECT source, file_name, count(*)::BIGINT AS lines, count(*) FILTER (WHERE c > 1)::BIGINT AS repeated_lines,
       sum(c - 1)::BIGINT AS extra_rows
FROM per_line GROUP BY source, file_name HAVING count(*) FILTER (WHERE c > 1) > 0
