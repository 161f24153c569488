-- uses: decoded_region_docs, region_doc_rows
WITH newest AS (
    SELECT feed_id, doc_id FROM decoded_region_docs WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY fetched_at DESC, doc_id DESC) = 1
)
SELECT * FROM newest JOIN region_doc_rows USING (doc_id)
