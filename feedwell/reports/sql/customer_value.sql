-- uses: purchases
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS money_score
FROM (
    SELECT customer_id, max(event_time) AS last_purchase, count(*) AS purchases,
        sum(exact_amount)::DECIMAL(28, 2) AS spent
    FROM purchases
    GROUP BY customer_id
)
