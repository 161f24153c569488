-- Each region's newest report, unless it is a total or has no population.
SELECT * FROM region_reports
QUALIFY row_number() OVER (PARTITION BY region_id ORDER BY fetched_at DESC, report_id DESC) = 1
    AND info.population <= 25000000
