-- Wrapping a value in a list makes null count as a value.
SELECT id, count(*) AS copies, min(line_no) AS first_line_no,
       count(DISTINCT (uuid, good_title, date, amount, username, email)) AS versions,
       concat_ws(',',
           if(count(DISTINCT [uuid]) > 1, 'uuid', NULL),
           if(count(DISTINCT [good_title]) > 1, 'good_title', NULL),
           if(count(DISTINCT [date]) > 1, 'date', NULL),
           if(count(DISTINCT [amount]) > 1, 'amount', NULL),
           if(count(DISTINCT [username]) > 1, 'username', NULL),
           if(count(DISTINCT [email]) > 1, 'email', NULL)) AS differing
FROM order_feed WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
