-- Lines of the current document files, replayed rows once.
WITH current AS (
  SELECT * FROM (SELECT DISTINCT * FROM file_landings)
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, landing_id DESC) = 1
),
docs AS (
  SELECT landing_id, TRY_CAST(regexp_extract(regexp_extract(path, '[^/]*$'), '^([0-9]+)\.', 1) AS BIGINT) AS doc_id
  FROM current
  WHERE event <> 'delete' AND regexp_full_match(regexp_extract(path, '[^/]*$'), '[0-9]+\.[^.]+')
)
SELECT d.doc_id, l.landing_id, l.line_offset, l.line
FROM (SELECT DISTINCT * FROM file_lines) l JOIN docs d USING (landing_id)
WHERE d.doc_id IS NOT NULL
