-- uses: street_sites
SELECT page_id, pos, unnest(generate_series(1, access_points))::INT AS point_no, street FROM street_sites
