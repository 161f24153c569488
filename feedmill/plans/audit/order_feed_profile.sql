WITH counted AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT COLUMNS(* EXCLUDE (line_no, seen_at))::VARCHAR FROM order_feed)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (id, uuid, good_title, date, amount, username, email))
    GROUP BY column_name, value
)
SELECT column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       if(column_name IN ('id', 'date', 'amount'), NULL, max(length(value))::INT) AS max_length
FROM (SELECT unnest(['id', 'uuid', 'good_title', 'date', 'amount', 'username', 'email']) AS column_name)
LEFT JOIN counted USING (column_name)
GROUP BY column_name
