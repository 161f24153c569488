-- uses: order_file_records
SELECT * EXCLUDE (record, has_header, problem) FROM order_file_records WHERE has_header AND problem IS NULL
