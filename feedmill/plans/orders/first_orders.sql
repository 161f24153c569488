-- Each order's first line.
SELECT * FROM order_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1
