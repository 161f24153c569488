-- uses: loadable_batch
SELECT t.* REPLACE (if(b.uuid IS NULL, t.payment_status, b.payment_status) AS payment_status)
FROM order_target t LEFT JOIN loadable_batch b ON b.uuid = t.uuid
UNION ALL
SELECT uuid, name, age, good_title, date, payment_status, total_price, amount, TIMESTAMP '2020-06-07 09:00:00'
FROM loadable_batch ANTI JOIN order_target USING (uuid)
