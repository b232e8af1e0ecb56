-- uses: stream_route
SELECT * FROM stream_route
