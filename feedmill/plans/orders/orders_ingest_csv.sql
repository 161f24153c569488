-- uses: order_file_records
SELECT run_at, id, uuid, good_title, date, amount, username, email
FROM order_file_records
WHERE has_header AND problem IS NULL
QUALIFY row_number() OVER (PARTITION BY run_at, id ORDER BY file_id, record_no) = 1
