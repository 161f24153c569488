-- uses: first_orders, first_goods
SELECT 'email' AS kind, email AS join_key, count(*) AS owners,
       (SELECT count(*) FROM first_orders o WHERE o.email = c.email) AS orders
FROM shop_customers c WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'good', name, count(*), (SELECT count(*) FROM first_orders o WHERE o.good_title = g.name)
FROM first_goods g WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
