-- uses: loadable_batch
WITH dated AS (
    SELECT b.*, greatest(b.seen_at, p.seen_at) AS last_modified_at
    FROM loadable_batch b
    JOIN (SELECT uuid, min(seen_at) AS seen_at FROM payment_feed GROUP BY uuid) p ON p.uuid = b.written_uuid
)
SELECT uuid, name, trunc(ceil(epoch(last_modified_at - birth_date::TIMESTAMP) / 86400) / 365.25)::INT AS age,
       good_title, date, payment_status, total_price, amount, last_modified_at
FROM dated
