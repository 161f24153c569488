-- uses: first_orders, first_goods, order_matches
WITH steps AS (
    SELECT seen_at::DATE AS seen_day, line_no,
           line_no IN (SELECT line_no FROM first_orders) AS is_kept,
           uuid IN (SELECT uuid FROM payment_feed) AS has_payment,
           email IN (SELECT email FROM shop_customers) AS has_customer,
           good_title IN (SELECT name FROM first_goods) AS has_good
    FROM order_feed
)
SELECT seen_day,
       count(*) AS lines,
       count(*) FILTER (is_kept) AS kept,
       count(*) FILTER (is_kept AND has_payment) AS with_payment,
       count(*) FILTER (is_kept AND has_payment AND has_customer) AS with_customer,
       count(*) FILTER (is_kept AND has_payment AND has_customer AND has_good) AS with_good,
       coalesce(sum(matches), 0)::BIGINT AS dataset_rows
FROM steps LEFT JOIN (SELECT line_no, count(*) AS matches FROM order_matches GROUP BY line_no) USING (line_no)
GROUP BY seen_day
