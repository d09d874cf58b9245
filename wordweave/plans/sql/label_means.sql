-- Mean vector of each label over all dimensions (unnormalised).
WITH v AS (SELECT vec_id, label, embedding FROM embeddings WHERE label IS NOT NULL AND embedding IS NOT NULL),
w AS (SELECT max(len(embedding)) AS n_dims FROM embeddings),
n AS (SELECT label, count(*) AS n FROM v GROUP BY label),
cells AS (
  SELECT label, CAST(i - 1 AS BIGINT) AS dim, COALESCE(CAST(embedding[i] AS DOUBLE), 0) AS x
  FROM v, range(1, len(embedding) + 1) AS r(i)
),
grid AS (SELECT label, n, CAST(d AS BIGINT) AS dim FROM n, w, range(0, w.n_dims) AS r(d))
SELECT g.label, g.dim, g.n, COALESCE(sum(c.x), 0) / g.n AS value
FROM grid g LEFT JOIN cells c ON c.label = g.label AND c.dim = g.dim
GROUP BY g.label, g.dim, g.n
