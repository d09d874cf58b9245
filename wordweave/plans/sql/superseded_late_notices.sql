-- Notices that landed after a newer version of the same path had landed.
WITH n AS (SELECT DISTINCT * FROM file_landings)
SELECT a.path, a.landing_id, a.modified_at,
  CAST((epoch_us(a.landed_at) - epoch_us(min(b.landed_at))) // 1000000 AS BIGINT) AS lag_seconds
FROM n a JOIN n b
  ON a.path = b.path
 AND (b.modified_at > a.modified_at OR (b.modified_at = a.modified_at AND b.landing_id > a.landing_id))
 AND b.landed_at < a.landed_at
GROUP BY a.path, a.landing_id, a.modified_at, a.landed_at
