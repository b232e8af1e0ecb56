-- uses: search_request_status
SELECT request_id FROM search_request_status WHERE status = 404
