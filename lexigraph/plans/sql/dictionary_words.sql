-- Distinct trimmed lexicon entries per kind.
WITH t AS (
  SELECT regexp_replace(word, '^[\s\x{3000}\x{0B}]+|[\s\x{3000}\x{0B}]+$', '', 'g') AS word, kind FROM lexicon
  WHERE kind IN ('word', 'stop')
)
SELECT word, kind, count(*)::BIGINT AS n_entries, length(word)::INTEGER AS len_chars FROM t WHERE word <> ''
GROUP BY word, kind
