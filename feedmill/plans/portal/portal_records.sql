-- Every record of every readable page, with its cells as JSON.
WITH pages AS (
    SELECT page_id, dataset_id, json_extract(if(json_valid(body), body, '[]'), '$[*]') AS records
    FROM portal_pages
)
SELECT page_id, dataset_id, (generate_subscripts(records, 1) - 1)::INT AS pos, unnest(records) -> 'Cells' AS cells
FROM pages
