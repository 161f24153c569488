-- uses: payment_doc_entries
WITH per_key AS (
    SELECT doc_id, uuid, count(*) AS repeats, first(success ORDER BY pos) AS first_success,
           last(success ORDER BY pos) AS last_success
    FROM payment_doc_entries GROUP BY doc_id, uuid
), docs AS (
    SELECT doc_id, json_type(if(json_valid(body), body, '0')) = 'OBJECT' AS readable FROM payment_docs
)
SELECT doc_id, readable,
       if(readable, coalesce(sum(repeats), 0)::BIGINT, NULL) AS entries,
       if(readable, count(uuid), NULL) AS uuids,
       if(readable, count(uuid) FILTER (first_success IS DISTINCT FROM last_success), NULL) AS conflicts,
       if(readable, count(uuid) FILTER (last_success IS NULL), NULL) AS no_status
FROM docs LEFT JOIN per_key USING (doc_id)
GROUP BY doc_id, readable
