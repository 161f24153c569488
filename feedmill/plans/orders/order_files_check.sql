-- uses: order_file_records
SELECT file_id,
       CASE has_header WHEN true THEN 'ok' WHEN false THEN 'bad_header' ELSE 'empty' END AS verdict,
       if(has_header, count(*) - 1, NULL) AS records,
       if(has_header, count(*) FILTER (problem = 'wrong_width'), NULL) AS wrong_width,
       if(has_header, count(*) FILTER (problem = 'wrong_type'), NULL) AS wrong_type
FROM order_files LEFT JOIN order_file_records USING (file_id)
GROUP BY file_id, has_header
