-- The dataset's rows whose lower-cased uuid is well-formed and unique.
-- uses: order_matches
SELECT * REPLACE (lower(m.uuid) AS uuid), m.uuid AS written_uuid
FROM order_matches m
WHERE regexp_full_match(lower(m.uuid), '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
QUALIFY count(*) OVER (PARTITION BY lower(m.uuid)) = 1
