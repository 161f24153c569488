-- uses: order_file_records, order_files_check
SELECT file_id, run_at, record_no, record, problem AS reason
FROM order_file_records WHERE has_header AND problem != 'header'
UNION ALL
SELECT file_id, f.run_at, 0, record, verdict
FROM order_files f
JOIN order_files_check USING (file_id)
LEFT JOIN (FROM order_file_records WHERE record_no = 0) USING (file_id)
WHERE verdict != 'ok'
