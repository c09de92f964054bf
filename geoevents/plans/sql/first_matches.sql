-- uses: containment, shapes
SELECT lat, lon, layer, shape_no, code, name
FROM (SELECT lat, lon, layer, min(shape_no) AS shape_no FROM containment GROUP BY ALL)
JOIN shapes USING (layer, shape_no)
