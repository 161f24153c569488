-- uses: orders_upsert_quarantine, target_change_feed
SELECT date::DATE AS order_day, count(*) AS orders, count(*) FILTER (payment_status) AS paid_orders,
       coalesce(sum(round_even(total_price * 100, 0)::BIGINT) FILTER (payment_status), 0)::BIGINT AS paid_cents,
       count(change) > 0 AS touched
FROM orders_upsert_quarantine LEFT JOIN target_change_feed USING (uuid)
GROUP BY order_day
