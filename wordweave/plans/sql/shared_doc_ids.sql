-- Document ids named by two or more current paths.
WITH current AS (
  SELECT * FROM (SELECT DISTINCT * FROM file_landings)
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, landing_id DESC) = 1
),
docs AS (
  SELECT path, TRY_CAST(regexp_extract(regexp_extract(path, '[^/]*$'), '^([0-9]+)\.', 1) AS BIGINT) AS doc_id
  FROM current
  WHERE event <> 'delete' AND regexp_full_match(regexp_extract(path, '[^/]*$'), '[0-9]+\.[^.]+')
)
SELECT doc_id, count(*) AS n_paths, list_sort(list(path)) AS paths
FROM docs WHERE doc_id IS NOT NULL GROUP BY doc_id HAVING count(*) >= 2
