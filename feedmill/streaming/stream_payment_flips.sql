WITH steps AS (
    SELECT *, lag(success) OVER history AS earlier, row_number() OVER history AS place
    FROM payment_feed WHERE uuid IS NOT NULL
    WINDOW history AS (PARTITION BY uuid ORDER BY entry_no)
)
SELECT uuid, count(*) AS entries, count(*) FILTER (place > 1 AND earlier IS DISTINCT FROM s.success) AS flips,
       count(*) FILTER (earlier AND NOT s.success) AS reversals, last(s.success ORDER BY entry_no) AS success
FROM steps s GROUP BY uuid HAVING flips > 0
