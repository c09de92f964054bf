-- uses: edges
WITH shifted AS (
    SELECT *, min(x1) OVER ring AS x0, min(y1) OVER ring AS y0,
           (x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0) AS twice
    FROM edges
    WINDOW ring AS (PARTITION BY layer, shape_no, polygon_no, ring_no)
)
SELECT layer, shape_no, code,
       if(ring_no = 1, 1, -1) * abs(sum(twice)) / 2 * 78000 * 111000 AS m2,
       x0 + sum((x1 + x2 - 2 * x0) * twice) / nullif(3 * sum(twice), 0) AS x,
       y0 + sum((y1 + y2 - 2 * y0) * twice) / nullif(3 * sum(twice), 0) AS y
FROM shifted
GROUP BY layer, shape_no, code, polygon_no, ring_no, x0, y0
