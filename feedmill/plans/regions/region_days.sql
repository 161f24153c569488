-- One row per current region and position in its dates.
-- uses: current_regions
SELECT region_id, (n - 1)::INT AS pos, dates[n] AS date, cases[n].v AS infected, cured[n].v AS recovered,
       CASE WHEN len(deaths) > 0 THEN deaths[n].v WHEN n <= len(cases) THEN 0 END AS dead,
       info.name AS region, info.population
FROM (SELECT *, generate_subscripts(dates, 1) AS n FROM current_regions)
