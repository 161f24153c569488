-- uses: payment_doc_entries
SELECT run_at, uuid, success
FROM payment_doc_entries
QUALIFY row_number() OVER (PARTITION BY run_at, uuid ORDER BY doc_id, pos DESC) = 1
