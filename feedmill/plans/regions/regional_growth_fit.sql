-- uses: region_days
WITH recent AS (
    SELECT * FROM region_days QUALIFY row_number() OVER (PARTITION BY region_id ORDER BY pos DESC) <= 14
), fitted AS (
    SELECT region_id, count(*)::INT AS points, regr_slope(ln(infected), pos) AS slope
    FROM recent WHERE infected > 0 GROUP BY region_id HAVING count(*) >= 7
)
SELECT region_id, points, if(abs(slope) < 1e-9, 0, slope) AS growth_rate,
       if(growth_rate > 0, ln(2) / growth_rate, NULL) AS doubling_days
FROM fitted
