-- uses: purchases
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS own_baskets
    FROM (SELECT DISTINCT customer_id, event_time, product_id FROM purchases)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
    count(*) * (SELECT count(DISTINCT (customer_id, event_time)) FROM items)
        / (a.own_baskets * b.own_baskets) AS lift
FROM items AS a JOIN items AS b USING (customer_id, event_time)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.own_baskets, b.own_baskets
HAVING count(*) >= 2
