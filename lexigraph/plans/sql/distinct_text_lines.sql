-- One row per text line, with its earliest load time and number of copies.
SELECT file_name, line_no, any_value(value) AS value, any_value(file_time) AS file_time,
       min(loaded_at) AS loaded_at, count(*)::BIGINT AS copies
FROM text_lines GROUP BY file_name, line_no
