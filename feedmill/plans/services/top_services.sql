SELECT (row_number() OVER (ORDER BY count(*) DESC, service_name NULLS LAST))::INT AS place, service_name,
       count(*) AS orders
FROM service_orders GROUP BY service_name QUALIFY place <= 10
