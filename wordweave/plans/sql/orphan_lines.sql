-- Per landing of file_lines without a notice: distinct offsets and UTF-8 bytes + 1 each.
SELECT landing_id, count(*) AS n_lines, sum(octet_length(encode(line)) + 1)::BIGINT AS n_bytes
FROM (SELECT DISTINCT * FROM file_lines)
WHERE landing_id NOT IN (SELECT landing_id FROM file_landings)
GROUP BY landing_id
