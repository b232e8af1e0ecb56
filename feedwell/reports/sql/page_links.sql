-- uses: hits
SELECT split_part(substr(referrer, 21), '?', 1) AS src, path AS dst, count(*) AS moves
FROM hits
WHERE starts_with(referrer, 'https://shop.example/') AND src <> dst
GROUP BY ALL
