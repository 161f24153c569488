-- Every entry of every readable payment document, repeated keys included, in document order.
WITH readable AS (
    SELECT doc_id, run_at, if(json_valid(body), body, '{}') AS body FROM payment_docs
)
SELECT doc_id, run_at, unnest(json_keys(body)) AS uuid, generate_subscripts(json_keys(body), 1) AS pos,
       (unnest(json_extract(body, '$.*')) ->> 'success')::BOOLEAN AS success
FROM readable
