-- uses: loadable_batch
SELECT b.uuid, if(t.uuid IS NULL, 'insert', 'update') AS change,
       t.payment_status AS old_status, b.payment_status AS new_status
FROM loadable_batch b LEFT JOIN order_target t ON t.uuid = b.uuid
WHERE t.uuid IS NULL OR t.payment_status IS DISTINCT FROM b.payment_status
