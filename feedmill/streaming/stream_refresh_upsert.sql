-- uses: first_orders, first_goods, loadable_batch
WITH unambiguous AS (
    SELECT lower(o.uuid) AS uuid
    FROM first_orders o JOIN shop_customers c ON c.email = o.email JOIN first_goods g ON g.name = o.good_title
    GROUP BY lower(o.uuid) HAVING count(*) = 1
), paid_for AS (
    SELECT * FROM loadable_batch SEMI JOIN unambiguous USING (uuid)
)
SELECT t.* REPLACE (if(b.uuid IS NULL, t.payment_status, b.payment_status) AS payment_status)
FROM order_target t LEFT JOIN paid_for b ON b.uuid = t.uuid
UNION ALL
SELECT uuid, name, age, good_title, date, payment_status, total_price, amount, TIMESTAMP '2020-06-07 09:00:00'
FROM paid_for ANTI JOIN order_target USING (uuid)
