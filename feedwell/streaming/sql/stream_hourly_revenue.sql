-- uses: purchases
SELECT date_trunc('hour', event_time) AS hour_start, payment_method, count(*) AS purchases,
    sum(amount) AS revenue,
    count(*) FILTER (epoch_us(received_at) - epoch_us(event_time) > 3600000000) AS late_purchases
FROM purchases
GROUP BY ALL
