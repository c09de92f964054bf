-- uses: shapes, edges
SELECT shape_no AS area_ord, s.code AS borough_code, name AS borough_name,
       any_value(len(polygons)) AS polygons, any_value(len(flatten(polygons))) AS rings,
       any_value(len(flatten(flatten(polygons)))) AS vertices,
       min(west) AS min_lon, min(south) AS min_lat, max(east) AS max_lon, max(north) AS max_lat
FROM shapes s
LEFT JOIN (SELECT layer, shape_no, min(x1) AS west, min(y1) AS south, max(x1) AS east, max(y1) AS north
           FROM edges GROUP BY ALL) USING (layer, shape_no)
WHERE layer = 'current'
GROUP BY ALL
