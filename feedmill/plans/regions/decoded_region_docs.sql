-- Every statistics document with its dates, its entries and its verdict.
WITH readable AS (
    SELECT * REPLACE (if(json_type(if(json_valid(body), body, '0')) = 'OBJECT', body, NULL) AS body)
    FROM region_docs
), decoded AS (
    SELECT *, from_json(body, '{"russia_stat_struct": {"dates": ["VARCHAR"], "data": "MAP(VARCHAR, JSON)"}}')
                  .russia_stat_struct AS root
    FROM readable
), listed AS (
    SELECT *, [from_json(entry, '{"info": {"name": "VARCHAR", "population": "BIGINT"}, "cases": [{"v": "BIGINT"}],
                                  "cured": [{"v": "BIGINT"}], "deaths": [{"v": "BIGINT"}]}')
               FOR entry IN map_values(root.data)] AS entries
    FROM decoded
), counted AS (
    SELECT *,
           len([e FOR e IN entries IF e.info.name IS NULL OR e.info.population IS NULL]) AS no_info,
           len([e FOR e IN entries
                IF e.info.population <= 25000000 AND coalesce(len(e.cases) * len(e.cured), 0) = 0]) AS no_series
    FROM listed
)
SELECT doc_id, feed_id, fetched_at, root.dates, entries,
       CASE WHEN body IS NULL THEN 'unreadable' WHEN root IS NULL THEN 'no_root'
            WHEN root.dates IS NULL THEN 'no_dates' WHEN root.data IS NULL THEN 'no_data'
            WHEN no_info > 0 THEN 'no_info' WHEN no_series > 0 THEN 'no_series' ELSE 'ok' END AS verdict,
       CASE verdict WHEN 'no_info' THEN no_info WHEN 'no_series' THEN no_series WHEN 'ok' THEN 0 END AS bad_regions
FROM counted
