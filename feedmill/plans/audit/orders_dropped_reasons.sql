-- uses: first_orders, first_goods, order_matches
SELECT line_no, id,
       CASE WHEN line_no NOT IN (SELECT line_no FROM first_orders) THEN 'duplicate'
            WHEN NOT EXISTS (FROM payment_feed p WHERE p.uuid = o.uuid) THEN 'no_payment'
            WHEN NOT EXISTS (FROM shop_customers c WHERE c.email = o.email) THEN 'no_customer'
            WHEN NOT EXISTS (FROM first_goods g WHERE g.name = o.good_title) THEN 'no_good'
       END AS reason
FROM order_feed o ANTI JOIN order_matches USING (line_no)
