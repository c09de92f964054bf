WITH cells AS (
    SELECT 'crime' AS dataset, snapshot_date, column_name, v
    FROM raw_crime
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (categorie, date, quart, pdq, latitude, longitude))
    UNION ALL
    SELECT 'accidents', snapshot_date, column_name, v
    FROM raw_accidents
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (gravite, cd_muncp, dt_accdn, loc_lat, loc_long, mrc))
)
SELECT dataset, snapshot_date, column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
       count(*) FILTER (trim(v, ' ') = '') AS blank_count,
       count(*) FILTER (trim(v, ' ') != '' AND (v LIKE ' %' OR v LIKE '% ')) AS padded_count,
       count(DISTINCT v) AS distinct_count, max(length(v)) AS max_length
FROM cells
GROUP BY ALL
