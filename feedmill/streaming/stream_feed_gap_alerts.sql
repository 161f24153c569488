WITH arrivals AS (
    SELECT seen_at, true AS is_order FROM order_feed UNION ALL SELECT seen_at, false FROM payment_feed
)
SELECT TIMESTAMP '1970-01-01 01:00:00' + to_hours(4 * ceil((epoch(seen_at) - 3600) / 14400)::BIGINT) AS run_at,
       count(*) FILTER (is_order) AS order_lines, count(*) FILTER (NOT is_order) AS payment_entries,
       CASE WHEN order_lines = 0 THEN 'no_orders' WHEN payment_entries = 0 THEN 'no_payments' END AS alert
FROM arrivals GROUP BY run_at
