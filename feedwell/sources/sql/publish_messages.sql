-- uses: landing_file_audit
SELECT event_id AS partition_no, records AS messages FROM landing_file_audit WHERE records > 0
