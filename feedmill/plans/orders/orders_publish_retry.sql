-- A uuid keeps the values of the row that was written first, and takes the payment status of its latest run.
-- uses: run_batches
WITH stamped AS (
    SELECT * REPLACE (if(is_accepted, run_at, TIMESTAMP '2020-06-07 10:00:00') AS last_modified_at)
    FROM run_batches WHERE is_sound
), history AS (
    SELECT *, TIMESTAMP '-infinity' AS run_at, true AS is_accepted FROM order_target
    UNION ALL
    SELECT * EXCLUDE (birth_date, is_sound)
             REPLACE (trunc(ceil(epoch(last_modified_at - birth_date::TIMESTAMP) / 86400) / 365.25)::INT AS age)
    FROM stamped
)
SELECT * EXCLUDE (run_at, is_accepted)
         REPLACE (first_value(payment_status) OVER (PARTITION BY uuid ORDER BY run_at DESC) AS payment_status)
FROM history
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY is_accepted DESC, run_at) = 1
