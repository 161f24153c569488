WITH marked AS (
    SELECT *, [success] IS DISTINCT FROM lag([success]) OVER (PARTITION BY uuid ORDER BY entry_no) AS is_start
    FROM payment_feed WHERE uuid IS NOT NULL
), numbered AS (
    SELECT *, (sum(is_start::INT) OVER (PARTITION BY uuid ORDER BY entry_no))::INT AS version_no FROM marked
)
SELECT uuid, version_no, success, count(*) AS entries, arg_min(seen_at, entry_no) AS valid_from,
       lead(valid_from) OVER (PARTITION BY uuid ORDER BY version_no) AS valid_to
FROM numbered GROUP BY uuid, version_no, success
