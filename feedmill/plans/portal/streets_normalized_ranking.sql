-- uses: street_sites
WITH spelt AS (
    SELECT access_points, street AS spelling,
           array_to_string(
               [CASE word WHEN 'ул.' THEN 'улица' WHEN 'пр-т' THEN 'проспект' WHEN 'пер.' THEN 'переулок' ELSE word END
                FOR word IN string_split(replace(lower(street), chr(160), ' '), ' ') IF word != ''],
               ' ') AS name
    FROM street_sites
)
SELECT name AS street, sum(access_points)::BIGINT AS points, count(DISTINCT spelling) AS spellings,
       rank() OVER (ORDER BY sum(access_points) DESC) AS place
FROM spelt WHERE name != '' GROUP BY name
