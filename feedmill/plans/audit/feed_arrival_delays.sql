-- uses: first_orders
WITH first_requests AS (
    SELECT * FROM service_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at NULLS LAST, ordered_at NULLS LAST) = 1
), delays AS (
    SELECT 'orders' AS feed, date AS placed, epoch(seen_at - date) / 3600 AS hours FROM first_orders
    UNION ALL
    SELECT 'services', ordered_at, epoch(received_at - ordered_at) / 3600 FROM first_requests
)
SELECT feed, date_trunc('month', placed)::DATE AS month, count(*) AS row_count,
       count(*) FILTER (hours > 4) AS over_4h, count(*) FILTER (hours > 24) AS over_24h,
       count(*) FILTER (hours > 72) AS over_72h, count(*) FILTER (hours > 168) AS over_168h,
       trunc(max(hours))::BIGINT AS worst_hours
FROM delays WHERE hours IS NOT NULL GROUP BY ALL
