-- uses: purchases
WITH sold AS (
    SELECT date_trunc('week', event_time)::DATE AS week, product_id, sum(units)::BIGINT AS units,
        sum(amount) AS revenue
    FROM purchases
    GROUP BY ALL
)
SELECT week,
    (row_number() OVER (PARTITION BY week ORDER BY units DESC, product_id))::INT AS position,
    product_id, units, revenue, units / sum(units) OVER (PARTITION BY week) AS unit_share
FROM sold
QUALIFY position <= 10
