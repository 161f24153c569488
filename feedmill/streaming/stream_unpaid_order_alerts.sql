WITH ordered AS (
    SELECT uuid, min(seen_at) AS first_seen, min(seen_at) + INTERVAL 72 HOURS AS deadline
    FROM order_feed WHERE uuid IS NOT NULL GROUP BY uuid
)
SELECT *, (SELECT min(seen_at) FROM payment_feed p WHERE p.uuid = o.uuid AND success) AS paid_late_at
FROM ordered o
WHERE deadline <= TIMESTAMP '2020-06-07 09:00:00'
  AND NOT EXISTS (FROM payment_feed p WHERE p.uuid = o.uuid AND success AND seen_at <= deadline)
