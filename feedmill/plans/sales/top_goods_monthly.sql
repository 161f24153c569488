-- uses: orders_dataset
WITH sold AS (
    SELECT date_trunc('month', date)::DATE AS order_month, good_title, sum(amount)::BIGINT AS units,
           coalesce(sum(total_price), 0) AS revenue
    FROM orders_dataset WHERE payment_status AND date IS NOT NULL AND amount > 0 GROUP BY ALL
)
SELECT order_month, (row_number() OVER (PARTITION BY order_month ORDER BY units DESC, good_title))::INT AS place,
       good_title, units, revenue, units / sum(units) OVER (PARTITION BY order_month) AS unit_share
FROM sold QUALIFY place <= 10
