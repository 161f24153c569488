WITH days AS (
    SELECT unnest(generate_series(min(seen_at)::DATE, max(seen_at)::DATE, INTERVAL 1 DAY))::DATE AS seen_day
    FROM payment_feed
), entries AS (
    SELECT success, seen_at::DATE AS since,
           min(seen_at::DATE) OVER (
               PARTITION BY uuid ORDER BY entry_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
           ) AS replaced
    FROM payment_feed WHERE uuid IS NOT NULL
)
SELECT seen_day,
       count(since) FILTER (success) AS paid_count,
       count(since) FILTER (NOT success) AS failed_count,
       count(since) FILTER (success IS NULL) AS unknown_count
FROM days LEFT JOIN entries ON seen_day >= since AND seen_day < coalesce(replaced, DATE 'infinity')
GROUP BY seen_day
