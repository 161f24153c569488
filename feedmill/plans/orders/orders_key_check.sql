-- uses: order_matches
SELECT uuid,
       if(regexp_full_match(uuid, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}'), 'repeated', 'malformed') AS problem,
       count(*) AS row_count,
       count(DISTINCT line_no) AS orders
FROM (SELECT lower(uuid) AS uuid, line_no FROM order_matches)
GROUP BY uuid
HAVING problem = 'malformed' OR row_count > 1
