-- uses: shapes, edges
WITH zone_edges AS (FROM edges WHERE layer = 'zones'), crossing AS (
    SELECT shape_no
    FROM zone_edges a
    JOIN zone_edges b USING (shape_no, polygon_no, ring_no)
    WHERE sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
        * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) < 0
      AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
        * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) < 0
), judged AS (
    SELECT *, flatten(flatten(polygons)) AS positions,
           CASE WHEN NOT readable THEN 'unreadable'
                WHEN polygons IS NULL THEN 'not_polygon'
                WHEN list_bool_or([abs(p[1]) > 180 OR abs(p[2]) > 90 FOR p IN positions])
                THEN 'out_of_range'
                WHEN len(positions) = 0 THEN 'empty'
                WHEN list_min([list_unique([p[:2] FOR p IN ring]) FOR ring IN flatten(polygons)]) < 3
                THEN 'degenerate'
                WHEN shape_no IN (FROM crossing) THEN 'self_crossing'
                ELSE 'ok' END AS status
    FROM shapes
    WHERE layer = 'zones'
)
SELECT shape_no AS zone_id, code AS zone_code, name AS zone_name, status,
       status NOT IN ('unreadable', 'not_polygon', 'out_of_range') AS usable,
       if(usable, len(positions), NULL) AS vertices
FROM judged
