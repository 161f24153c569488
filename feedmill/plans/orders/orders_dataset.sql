-- uses: order_matches
SELECT uuid, name, age, good_title, date, payment_status, total_price, amount FROM order_matches
