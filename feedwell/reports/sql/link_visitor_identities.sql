-- uses: hits
WITH RECURSIVE logins AS (
    SELECT DISTINCT customer_id, ip FROM hits WHERE customer_id IS NOT NULL
), lowest(customer_id, group_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, customer_id FROM logins
    UNION ALL
    SELECT customer_id, min(offer)
    FROM (SELECT ip, min(group_id) AS offer FROM lowest JOIN logins USING (customer_id) GROUP BY ip)
    JOIN logins USING (ip)
    JOIN recurring.lowest AS known USING (customer_id)
    WHERE offer < known.group_id
    GROUP BY customer_id
), sizes AS (
    SELECT group_id, count(DISTINCT customer_id) AS group_customers,
        count(DISTINCT ip) AS group_addresses
    FROM lowest JOIN logins USING (customer_id)
    GROUP BY group_id
)
SELECT * FROM lowest JOIN sizes USING (group_id)
