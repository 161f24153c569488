-- uses: stream_regional_export
SELECT * EXCLUDE (doc_id) FROM stream_regional_export
