-- uses: first_orders, first_goods, latest_payments
WITH orders AS (
    SELECT * FROM first_orders WHERE regexp_full_match(lower(uuid), '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
    QUALIFY row_number() OVER (PARTITION BY lower(uuid) ORDER BY line_no) = 1
), complete AS (
    SELECT lower(o.uuid) AS uuid,
           o.username AS name,
           trunc(ceil(epoch(TIMESTAMP '2020-06-07 09:00:00' - c.birth_date::TIMESTAMP) / 86400) / 365.25)::INT AS age,
           o.good_title,
           o.date,
           p.success AS payment_status,
           round_even(g.price * o.amount * 100, 0) / 100 AS total_price,
           o.amount
    FROM orders o
    JOIN latest_payments p ON p.uuid = o.uuid
    JOIN shop_customers c ON c.email = o.email
    JOIN first_goods g ON g.name = o.good_title
    QUALIFY row_number() OVER (PARTITION BY o.line_no ORDER BY c.id, g.row_no) = 1
)
SELECT t.* REPLACE (if(b.uuid IS NULL, t.payment_status, b.payment_status) AS payment_status)
FROM order_target t LEFT JOIN complete b ON b.uuid = t.uuid
UNION ALL
SELECT *, TIMESTAMP '2020-06-07 09:00:00' FROM complete ANTI JOIN order_target USING (uuid)
