-- Current file per path (latest modified_at, ties to the larger landing_id), deletes
-- removed, with the file-name class and document id.
WITH notices AS (SELECT DISTINCT * FROM file_landings),
current AS (
  SELECT * FROM notices
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, landing_id DESC) = 1
),
named AS (
  SELECT *, regexp_extract(path, '[^/]*$') AS file_name FROM current WHERE event <> 'delete'
),
classed AS (
  SELECT *,
    CASE WHEN regexp_full_match(file_name, '[0-9]+\.[^.]+')
         THEN TRY_CAST(regexp_extract(file_name, '^([0-9]+)\.', 1) AS BIGINT) END AS digits
  FROM named
)
SELECT path, file_name,
  CASE WHEN starts_with(file_name, '_') OR starts_with(file_name, '.') THEN 'hidden'
       WHEN digits IS NOT NULL THEN 'document' ELSE 'invalid' END AS kind,
  CASE WHEN starts_with(file_name, '_') OR starts_with(file_name, '.') THEN NULL ELSE digits END AS doc_id,
  landing_id, modified_at, size_bytes
FROM classed
