-- uses: order_matches
WITH favourites AS (
    SELECT customer_id, good_title FROM order_matches GROUP BY customer_id, good_title
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, min(line_no)) = 1
)
SELECT c.id AS customer_id, count(m.line_no) AS orders, count(*) FILTER (payment_status) AS paid_orders,
       coalesce(sum(total_price) FILTER (payment_status), 0) AS spent,
       min(date) AS first_order, max(date) AS last_order, any_value(f.good_title) AS favourite_good
FROM shop_customers c
LEFT JOIN order_matches m ON m.customer_id = c.id
LEFT JOIN favourites f ON f.customer_id = c.id
GROUP BY c.id
