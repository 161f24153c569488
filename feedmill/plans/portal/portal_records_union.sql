-- uses: portal_records
SELECT page_id, pos, dataset_id, caption, cells ->> 'District' AS district, cells ->> 'Location' AS location,
       cells ->> 'ParkName' AS park_name, cells ->> 'LibraryName' AS library_name,
       (cells ->> 'NumberOfAccessPoints')::INT AS access_points, (cells ->> 'Capacity')::INT AS capacity
FROM portal_records LEFT JOIN portal_catalog USING (dataset_id)
