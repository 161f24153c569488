-- uses: region_days
WITH gapless AS (
    SELECT region_id, pos, date, infected AS reported,
           coalesce(last_value(infected IGNORE NULLS) OVER (PARTITION BY region_id ORDER BY pos), 0) AS filled
    FROM region_days
)
SELECT *, min(filled) OVER (PARTITION BY region_id ORDER BY pos DESC) AS repaired FROM gapless
