WITH ranked AS (
    SELECT date_trunc('month', ordered_at)::DATE AS order_month,
           (row_number() OVER (PARTITION BY order_month ORDER BY count(*) DESC, service_name NULLS LAST))::INT
               AS place,
           service_name, count(*) AS orders
    FROM service_orders WHERE ordered_at IS NOT NULL GROUP BY order_month, service_name
)
SELECT this.*, earlier.place AS previous_place
FROM ranked this
LEFT JOIN ranked earlier ON earlier.order_month = this.order_month - INTERVAL 1 MONTH
                        AND earlier.service_name IS NOT DISTINCT FROM this.service_name
WHERE this.place <= 10
