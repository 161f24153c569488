SELECT id, uuid, good_title, date, amount, username, email, line_no, count(*) OVER (PARTITION BY id) AS copies
FROM order_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1
