-- Long-form centroids of the well-formed centroid files.
WITH l AS (
  SELECT DISTINCT file_name, line_no, string_split_regex(trim(line), ' +') AS pieces
  FROM centroid_files WHERE NOT regexp_full_match(line, '\s*')
),
judged AS (
  SELECT file_name
  FROM l
  GROUP BY file_name
  HAVING bool_and(list_bool_and(list_transform(pieces,
           lambda p: regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))))
     AND min(len(pieces)) = max(len(pieces))
)
SELECT l.file_name, CAST(l.line_no AS INTEGER) AS cluster_id, CAST(i - 1 AS BIGINT) AS doc_id,
       CAST(l.pieces[i] AS DOUBLE) AS value
FROM l JOIN judged USING (file_name), range(1, len(l.pieces) + 1) AS r(i)
