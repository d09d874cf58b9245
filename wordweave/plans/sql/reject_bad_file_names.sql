-- Current files whose names are neither hidden nor a document name.
WITH current AS (
  SELECT * FROM (SELECT DISTINCT * FROM file_landings)
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, landing_id DESC) = 1
),
named AS (SELECT path, landing_id, regexp_extract(path, '[^/]*$') AS file_name FROM current WHERE event <> 'delete'),
bad AS (
  SELECT * FROM named
  WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
    AND NOT (regexp_full_match(file_name, '[0-9]+\.[^.]+')
             AND TRY_CAST(regexp_extract(file_name, '^([0-9]+)\.', 1) AS BIGINT) IS NOT NULL)
)
SELECT b.path, b.file_name, b.landing_id,
  (SELECT count(DISTINCT line_offset) FROM file_lines l WHERE l.landing_id = b.landing_id) AS n_lines
FROM bad b
