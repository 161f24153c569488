WITH kept AS (
    SELECT * FROM region_reports
    QUALIFY row_number() OVER (PARTITION BY fetch_id, region_id ORDER BY report_id DESC) = 1
), reported AS (
    SELECT report_id, fetch_id, info.population, (generate_subscripts(cases, 1) - 1)::INT AS pos,
           unnest(cases).v AS value
    FROM kept
)
SELECT t.report_id, pos, fetch_id, t.value AS total_cases, coalesce(sum(r.value), 0)::BIGINT AS region_cases,
       count(r.value) AS regions
FROM reported t LEFT JOIN (FROM reported WHERE population <= 25000000) r USING (fetch_id, pos)
WHERE t.population > 25000000
GROUP BY t.report_id, pos, fetch_id, t.value
HAVING total_cases != region_cases
