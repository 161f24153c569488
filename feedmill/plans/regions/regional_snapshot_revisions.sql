WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY fetched_at, report_id) AS report_no
    FROM region_reports
), reported AS (
    SELECT report_id, region_id, report_no, dates[n] AS date, unnest(['cases', 'cured', 'deaths']) AS series,
           unnest([cases[n].v, cured[n].v, deaths[n].v]) AS value
    FROM (SELECT *, generate_subscripts(dates, 1) AS n FROM numbered)
    WHERE list_position(dates, dates[n]) = n
)
SELECT later.report_id, date, series, region_id, earlier.value AS old_value, later.value AS new_value
FROM reported later
JOIN (SELECT * REPLACE (report_no + 1 AS report_no) FROM reported) earlier
     USING (region_id, report_no, date, series)
WHERE earlier.value != later.value
