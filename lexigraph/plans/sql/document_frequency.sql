-- Number of distinct document ids having each term.
WITH lines AS (
  SELECT file_name, line_no, any_value(value) AS value FROM corpus_lines GROUP BY file_name, line_no
), fields AS (
  SELECT file_name, line_no, string_split(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)) AS f FROM lines
), docs AS (
  SELECT file_name, line_no, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS doc_id, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text
  FROM fields WHERE len(f) >= 2
), lex AS (
  SELECT regexp_replace(word, '^[\s\x{3000}\x{0B}]+|[\s\x{3000}\x{0B}]+$', '', 'g') AS w, kind
  FROM lexicon WHERE kind IN ('word', 'stop')
), dict AS (
  SELECT DISTINCT w FROM lex WHERE w <> ''
), stops AS (
  SELECT DISTINCT w FROM lex WHERE w <> '' AND kind = 'stop'
), pat AS (
  SELECT coalesce((SELECT string_agg(regexp_escape(w), '|' ORDER BY length(w) DESC, w) FROM dict) || '|', '')
         || '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+' AS p
), seg AS (
  SELECT file_name, line_no, doc_id, regexp_extract_all(lower(text), (SELECT p FROM pat)) AS t FROM docs
), terms AS (
  SELECT * FROM (
    SELECT file_name, line_no, doc_id, unnest(range(len(t)))::INTEGER AS pos, unnest(t) AS term FROM seg
  ) WHERE term NOT IN (SELECT w FROM stops)
), tf AS (
  SELECT doc_id, term, count(*)::BIGINT AS tf FROM terms GROUP BY doc_id, term
), df AS (
  SELECT term, count(*)::BIGINT AS df FROM tf GROUP BY term
), n AS (
  SELECT count(*)::BIGINT AS n_docs FROM docs
), scores AS (
  SELECT doc_id, term, tf, df, tf * ln(n_docs // df) AS score, n_docs FROM tf JOIN df USING (term), n
)
SELECT term, df FROM df
