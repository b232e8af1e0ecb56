-- uses: hits, purchases
WITH seen AS (
    SELECT substr(path, 10) AS product_id, count(*) AS times_seen
    FROM hits
    WHERE method = 'GET' AND status BETWEEN 200 AND 399 AND path LIKE '/product/_%'
    GROUP BY 1
), sold AS (
    SELECT product_id, count(*) AS times_sold, sum(amount) AS amount FROM purchases GROUP BY 1
)
SELECT product_id, coalesce(times_seen, 0) AS views, coalesce(times_sold, 0) AS purchases,
    coalesce(amount, 0) AS revenue, coalesce(times_sold, 0) / times_seen AS purchases_per_view
FROM seen FULL JOIN sold USING (product_id)
