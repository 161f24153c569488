-- uses: region_days
WITH weeks AS (
    SELECT *, infected - lag(infected, 7) OVER (PARTITION BY region_id ORDER BY pos) AS new_cases,
           new_cases * 100000 / population AS incidence
    FROM region_days WHERE population > 0
)
SELECT date, (row_number() OVER (PARTITION BY date ORDER BY incidence DESC, region_id, pos))::INT AS place,
       region_id, region, new_cases, incidence
FROM weeks WHERE date IS NOT NULL AND new_cases IS NOT NULL
QUALIFY place <= 10
