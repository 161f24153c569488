-- uses: portal_records
WITH fields AS (
    SELECT dataset_id, unnest(json_keys(cells)) AS field, unnest(json_type(cells, '$.*')) AS kind
    FROM portal_records
)
SELECT dataset_id, field, count(*) FILTER (kind != 'NULL') AS with_value,
       count(*) FILTER (kind = 'NULL') AS with_null,
       (SELECT count(*) FROM portal_records r WHERE r.dataset_id = f.dataset_id) - count(*) AS absent
FROM fields f GROUP BY dataset_id, field
