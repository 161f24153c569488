-- uses: region_days
SELECT region_id, pos, date,
       infected - lag(infected) OVER days AS new_infected,
       recovered - lag(recovered) OVER days AS new_recovered,
       dead - lag(dead) OVER days AS new_dead,
       infected - recovered - dead AS active,
       (infected - lag(infected, 7) OVER days) / 7 AS week_average
FROM region_days
WINDOW days AS (PARTITION BY region_id ORDER BY pos)
