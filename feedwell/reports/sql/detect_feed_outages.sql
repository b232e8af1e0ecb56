-- uses: verdicts
SELECT feed, received_at AS silent_from,
    lead(received_at) OVER (PARTITION BY feed ORDER BY received_at) AS silent_until,
    (epoch_us(silent_until) // 1000000 - epoch_us(silent_from) // 1000000) / 3600 AS silent_hours
FROM verdicts
QUALIFY silent_hours > 6
