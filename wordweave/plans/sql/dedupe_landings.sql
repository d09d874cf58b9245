-- One row per version: equal path, event, modified_at and size_bytes (nulls equal).
SELECT max(landing_id) AS landing_id, path, event, size_bytes, modified_at, min(landed_at) AS landed_at
FROM (SELECT DISTINCT * FROM file_landings)
GROUP BY path, event, modified_at, size_bytes
