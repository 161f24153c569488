-- uses: first_orders, latest_payments, first_goods
SELECT o.id, o.uuid, o.good_title, o.date, o.amount, o.username, o.email, p.success,
       c.id AS id_customer, c.name, c.birth_date, c.phone, g.id AS id_good, g.price
FROM first_orders o
JOIN latest_payments p ON p.uuid = o.uuid
JOIN shop_customers c ON c.email = o.email
JOIN first_goods g ON g.name = o.good_title
