-- uses: purchases
WITH visits AS (
    SELECT *, min(week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM (SELECT DISTINCT customer_id, date_trunc('week', event_time)::DATE AS week FROM purchases)
), cohorts AS (
    SELECT cohort_week, count(DISTINCT customer_id) AS cohort_customers FROM visits GROUP BY 1
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS active_customers,
    cohort_customers, count(*) / cohort_customers AS retention
FROM visits JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_later, cohort_customers
