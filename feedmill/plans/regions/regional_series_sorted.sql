-- uses: region_days
SELECT row_number() OVER (ORDER BY date NULLS LAST, region NULLS LAST, region_id, pos) AS row_no,
       region_id, pos, date, infected, recovered, dead, region
FROM region_days
