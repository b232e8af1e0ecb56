-- uses: page_links
WITH RECURSIVE reached(path, depth, previous_path) USING KEY (path) AS (
    SELECT '/home', 0, NULL::VARCHAR
    UNION ALL
    SELECT dst, min(depth) + 1, min(src)
    FROM reached JOIN page_links ON src = path
    WHERE dst NOT IN (SELECT path FROM recurring.reached)
    GROUP BY dst
)
SELECT *
FROM (SELECT DISTINCT unnest([src, dst]) AS path FROM page_links) LEFT JOIN reached USING (path)
