-- uses: first_orders, latest_payments
WITH bought AS (
    SELECT email, date, date_trunc('month', min(date) OVER (PARTITION BY email))::DATE AS cohort_month
    FROM first_orders JOIN latest_payments USING (uuid)
    WHERE success AND email IS NOT NULL AND date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT email) AS size FROM bought GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, date::DATE)::INT AS months_since,
       count(DISTINCT email) AS buyers, count(DISTINCT email) / any_value(size) AS retention
FROM bought JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since
