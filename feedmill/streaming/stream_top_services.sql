WITH windowed AS (
    SELECT time_bucket(INTERVAL 4 HOURS, ordered_at) - to_hours(unnest([0, 4, 8, 12, 16, 20])) AS window_start,
           service_name
    FROM (SELECT DISTINCT * FROM service_orders WHERE ordered_at IS NOT NULL)
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, service_name NULLS LAST))::INT AS place,
       service_name, count(*) AS orders
FROM windowed GROUP BY window_start, service_name QUALIFY place <= 10
