-- The records of the Wi-Fi datasets that have a street and access points.
-- uses: portal_records
SELECT page_id, pos, cells ->> 'District' AS district, string_split(cells ->> 'Location', ',')[2] AS street,
       (cells ->> 'NumberOfAccessPoints')::INT AS access_points, [list_pos, dataset_id, page_id, pos] AS listed
FROM portal_records JOIN portal_catalog USING (dataset_id)
WHERE category_code = 121 AND contains(lower(caption), 'wi-fi') AND street IS NOT NULL AND access_points > 0
