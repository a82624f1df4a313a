-- The lowest-numbered line of each text file.
SELECT file_name, line_no AS first_line_no, value
FROM (SELECT file_name, line_no, value, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS r FROM text_lines)
WHERE r = 1
