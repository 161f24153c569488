-- uses: first_orders
WITH items AS (
    SELECT DISTINCT email, date::DATE AS day, good_title
    FROM first_orders WHERE email IS NOT NULL AND date IS NOT NULL AND good_title IS NOT NULL
), supported AS (
    SELECT *, count(*) OVER (PARTITION BY good_title) AS support FROM items
)
SELECT a.good_title AS title_a, b.good_title AS title_b, count(*) AS baskets,
       count(*) * (SELECT count(DISTINCT (email, day)) FROM items) / (a.support * b.support) AS lift
FROM supported a JOIN supported b USING (email, day)
WHERE a.good_title < b.good_title
GROUP BY a.good_title, b.good_title, a.support, b.support
HAVING count(*) >= 2
