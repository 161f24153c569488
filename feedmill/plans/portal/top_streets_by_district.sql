-- uses: street_sites
SELECT district,
       (row_number() OVER (PARTITION BY district ORDER BY sum(access_points) DESC, min(listed)))::INT AS place,
       street, sum(access_points)::BIGINT AS points
FROM street_sites GROUP BY district, street QUALIFY place <= 5
