-- uses: extract_log_fields
SELECT * FROM extract_log_fields WHERE event_time IS NOT NULL AND status IS NOT NULL
