-- uses: first_orders
WITH o AS (
    SELECT uuid, count(*) AS n, min(seen_at) AS seen_at FROM first_orders GROUP BY uuid
), p AS (
    SELECT uuid, count(*) AS n, min(seen_at) AS seen_at, last(success ORDER BY entry_no) AS success
    FROM payment_feed GROUP BY uuid
)
SELECT uuid, coalesce(o.n, 0) AS orders, coalesce(p.n, 0) AS entries,
       CASE WHEN o.n IS NULL THEN 'no_order' WHEN p.n IS NULL THEN 'no_payment'
            WHEN success THEN 'paid' WHEN NOT success THEN 'failed' ELSE 'unknown' END AS state,
       trunc(epoch(p.seen_at - o.seen_at) / 3600)::BIGINT AS lag_hours
FROM o FULL JOIN p USING (uuid)
WHERE uuid IS NOT NULL
