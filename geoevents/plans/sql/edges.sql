-- uses: shapes
WITH polygons AS (
    SELECT layer, shape_no, code, generate_subscripts(polygons, 1) AS polygon_no,
           unnest(polygons) AS polygon
    FROM shapes
), rings AS (
    SELECT * EXCLUDE (polygon), generate_subscripts(polygon, 1) AS ring_no, unnest(polygon) AS ring
    FROM polygons
), positions AS (
    SELECT * EXCLUDE (ring), unnest(ring) AS p, unnest(ring[2:] || ring[:1]) AS q FROM rings
)
SELECT * EXCLUDE (p, q), p[1] AS x1, p[2] AS y1, q[1] AS x2, q[2] AS y2 FROM positions
