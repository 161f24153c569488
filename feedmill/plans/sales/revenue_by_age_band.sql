-- uses: orders_dataset
WITH paid AS (
    SELECT coalesce(strftime(date, '%Y-%m'), 'unknown') AS month,
           if(age >= 0, (age // 10 * 10) || '-' || (age // 10 * 10 + 9), 'unknown') AS band, amount, total_price
    FROM orders_dataset WHERE payment_status
)
SELECT coalesce(month, 'all') AS order_month, coalesce(band, 'all') AS age_band, count(*) AS orders,
       coalesce(sum(amount), 0)::BIGINT AS units, coalesce(sum(total_price), 0) AS revenue
FROM paid GROUP BY CUBE (month, band) HAVING count(*) > 0
