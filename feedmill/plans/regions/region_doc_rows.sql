-- One row per valid statistics document, region and date.
-- uses: decoded_region_docs
WITH regions AS (
    SELECT doc_id, dates, unnest(entries) AS e FROM decoded_region_docs WHERE verdict = 'ok'
)
SELECT doc_id, dates[n] AS date, e.cases[n].v AS infected, e.cured[n].v AS recovered,
       CASE WHEN len(e.deaths) > 0 THEN e.deaths[n].v WHEN n <= len(e.cases) THEN 0 END AS dead,
       e.info.name AS region
FROM (SELECT *, generate_subscripts(dates, 1) AS n FROM regions WHERE e.info.population <= 25000000)
