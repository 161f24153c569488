-- A uuid keeps the values of its first accepted row and takes the payment status of its last.
-- uses: run_batches
WITH history AS (
    SELECT *, TIMESTAMP '-infinity' AS run_at FROM order_target
    UNION ALL
    SELECT * EXCLUDE (birth_date, is_sound, is_accepted) FROM run_batches WHERE is_accepted
)
SELECT * EXCLUDE (run_at)
         REPLACE (first_value(payment_status) OVER (PARTITION BY uuid ORDER BY run_at DESC) AS payment_status)
FROM history
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY run_at) = 1
