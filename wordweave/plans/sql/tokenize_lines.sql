-- Raw tokens of the current document lines with their 0-based position in the line.
WITH current AS (
  SELECT * FROM (SELECT DISTINCT * FROM file_landings)
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, landing_id DESC) = 1
),
docs AS (
  SELECT landing_id, TRY_CAST(regexp_extract(regexp_extract(path, '[^/]*$'), '^([0-9]+)\.', 1) AS BIGINT) AS doc_id
  FROM current
  WHERE event <> 'delete' AND regexp_full_match(regexp_extract(path, '[^/]*$'), '[0-9]+\.[^.]+')
),
lines AS (
  SELECT d.doc_id, l.landing_id, l.line_offset,
         regexp_extract_all(l.line, '[^ \t\n\r\f]+') AS toks
  FROM (SELECT DISTINCT * FROM file_lines) l JOIN docs d USING (landing_id)
  WHERE d.doc_id IS NOT NULL
)
SELECT doc_id, landing_id, line_offset, CAST(i - 1 AS INTEGER) AS position, toks[i] AS token
FROM lines, range(1, len(toks) + 1) AS r(i)
