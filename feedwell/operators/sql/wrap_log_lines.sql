-- uses: scan_text
SELECT event_id, json_object('log', log)::VARCHAR AS value FROM scan_text
