-- The dataset's rows, with the line and the customer behind each.
-- uses: first_orders, latest_payments, first_goods
SELECT o.uuid,
       o.username AS name,
       trunc(ceil(epoch(TIMESTAMP '2020-06-07 09:00:00' - c.birth_date::TIMESTAMP) / 86400) / 365.25)::INT AS age,
       o.good_title,
       o.date,
       p.success AS payment_status,
       round_even(g.price * o.amount * 100, 0) / 100 AS total_price,
       o.amount,
       o.line_no,
       o.seen_at,
       c.id AS customer_id,
       c.birth_date
FROM first_orders o
JOIN latest_payments p ON p.uuid = o.uuid
JOIN shop_customers c ON c.email = o.email
JOIN first_goods g ON g.name = o.good_title
