-- uses: first_orders
SELECT o.line_no, o.email, min(c.id) AS customer_id, count(*) AS candidates
FROM (FROM first_orders ANTI JOIN shop_customers USING (email)) o
JOIN shop_customers c ON lower(trim(c.email, ' ')) = lower(trim(o.email, ' '))
WHERE trim(o.email, ' ') != ''
GROUP BY o.line_no, o.email
