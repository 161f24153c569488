-- uses: decoded_region_docs
SELECT doc_id, verdict, bad_regions FROM decoded_region_docs
