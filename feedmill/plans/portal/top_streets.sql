-- uses: street_sites
SELECT (row_number() OVER (ORDER BY sum(access_points) DESC, min(listed)))::INT AS place, street,
       sum(access_points)::BIGINT AS points
FROM street_sites GROUP BY street QUALIFY place <= 5
