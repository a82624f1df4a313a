-- Saved-stage rows outside the size file part-r-00003.
WITH t AS (
  SELECT dir, file_name, line_no, value, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM stage_lines
), parsed AS (
  SELECT dir, file_name, line_no, 'n_docs' AS kind, NULL::VARCHAR AS term, NULL::VARCHAR AS doc_id,
         CAST(regexp_extract(t, '^count\t([0-9]+)$', 1) AS BIGINT) AS n
  FROM t WHERE contains(file_name, 'part-r-00003') AND regexp_full_match(t, 'count\t[0-9]+')
  UNION ALL
  SELECT dir, file_name, line_no, 'tf', regexp_extract(t, '^([^\t]*)_([^_\t]+)\t([0-9]+)$', 1),
         regexp_extract(t, '^([^\t]*)_([^_\t]+)\t([0-9]+)$', 2), CAST(regexp_extract(t, '^([^\t]*)_([^_\t]+)\t([0-9]+)$', 3) AS BIGINT)
  FROM t WHERE NOT contains(file_name, 'part-r-00003') AND regexp_full_match(t, '[^\t]*_[^_\t]+\t[0-9]+')
), tf AS (
  SELECT dir, doc_id, term, sum(n)::BIGINT AS tf FROM parsed WHERE kind = 'tf' GROUP BY dir, doc_id, term
), df AS (
  SELECT dir, term, count(*)::BIGINT AS df FROM tf GROUP BY dir, term
), sizes AS (
  SELECT dir, max(n)::BIGINT AS n_docs FROM parsed WHERE kind = 'n_docs' GROUP BY dir
), stats AS (
  SELECT dir, doc_id, term, tf, df, n_docs FROM tf JOIN df USING (dir, term) JOIN sizes USING (dir)
)
SELECT dir, file_name, line_no, value FROM stage_lines WHERE NOT contains(file_name, 'part-r-00003')
