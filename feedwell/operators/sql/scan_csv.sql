-- uses: file_csv_rows
SELECT event_id, place, to_json(record)::VARCHAR AS value FROM file_csv_rows WHERE is_delivery
