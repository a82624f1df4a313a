-- Rank lost at dead ends by one update.
WITH parsed AS (
  SELECT file_name, line_no, value, regexp_extract_all(value, '[^ \t\n\r\f]+') AS f FROM rank_lines
), checked AS (
  SELECT *, CASE WHEN len(f) = 0 THEN 'empty' WHEN len(f) = 1 THEN 'no rank'
                 WHEN NOT regexp_full_match(f[2], '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN 'bad rank'
            END AS reason
  FROM parsed
), v AS (
  SELECT file_name, line_no, f[1] AS id, CAST(f[2] AS DOUBLE) AS rank, f[3:] AS links FROM checked WHERE reason IS NULL
), nodes AS (
  SELECT id FROM v UNION SELECT unnest(links) FROM v
), inflow AS (
  SELECT id, sum(share) AS inflow FROM (SELECT unnest(links) AS id, rank / len(links) AS share FROM v WHERE len(links) > 0) GROUP BY id
), merged AS (
  SELECT id, list_sort(flatten(list(links))) AS links FROM v GROUP BY id
), joined AS (
  SELECT id, coalesce(i.inflow, 0.0)::DOUBLE AS inflow, coalesce(m.links, []::VARCHAR[]) AS links
  FROM nodes LEFT JOIN inflow i USING (id) LEFT JOIN merged m USING (id)
), degrees AS (
  SELECT id, sum(n_lines)::BIGINT AS n_lines, sum(out_degree)::BIGINT AS out_degree, sum(in_degree)::BIGINT AS in_degree
  FROM (SELECT id, 1 AS n_lines, len(links) AS out_degree, 0 AS in_degree FROM v
        UNION ALL SELECT unnest(links), 0, 0, 1 FROM v)
  GROUP BY id
)
SELECT (SELECT count(*) FROM nodes)::BIGINT AS nodes,
       (SELECT count(*) FROM v WHERE len(links) = 0)::BIGINT AS dead_end_lines,
       (SELECT coalesce(sum(rank), 0.0) FROM v)::DOUBLE AS rank_in,
       (SELECT coalesce(sum(rank), 0.0) FROM v WHERE len(links) = 0)::DOUBLE AS rank_lost,
       (SELECT coalesce(sum(0.8::DOUBLE * inflow + 0.05::DOUBLE), 0.0) FROM joined)::DOUBLE AS rank_out
