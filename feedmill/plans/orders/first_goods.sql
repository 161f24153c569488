-- Each good's first row.
SELECT * FROM shop_goods QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1
