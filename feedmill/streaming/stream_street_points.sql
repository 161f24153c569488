-- uses: street_sites
SELECT street, sum(access_points)::BIGINT AS points, count(*) AS sites FROM street_sites GROUP BY street
