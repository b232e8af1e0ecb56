-- uses: extract_log_fields
SELECT _id, ip, timestamp, method, url, status, '1.5.4' AS version
FROM extract_log_fields
WHERE status IS NOT NULL
