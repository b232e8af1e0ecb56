-- uses: hits
WITH searches AS (
    SELECT ip, regexp_extract('&' || substr(url, length(path) + 2), '&q=([^&]*)', 1) AS asked,
        trim(lower(try(url_decode(replace(asked, '+', ' ')))), ' ') AS term
    FROM hits
    WHERE path = '/search' AND regexp_full_match(asked, '([^%]|%[0-9A-Fa-f]{2})*')
)
SELECT (row_number() OVER (ORDER BY count(*) DESC, term))::INT AS position, term,
    count(*) AS searches, count(DISTINCT ip) AS visitors
FROM searches
WHERE term <> ''
GROUP BY term
QUALIFY position <= 100
