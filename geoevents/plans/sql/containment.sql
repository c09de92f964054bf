-- uses: curated_events, edge_bands
WITH odd_rings AS (
    SELECT lat, lon, layer, shape_no, polygon_no, ring_no
    FROM (SELECT DISTINCT lat, lon FROM curated_events)
    JOIN edge_bands ON band = floor(lat * 2000)::BIGINT AND layer != 'zones'
    WHERE (y1 > lat) != (y2 > lat) AND lon < (x2 - x1) * (lat - y1) / (y2 - y1) + x1
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT DISTINCT lat, lon, layer, shape_no
FROM odd_rings
GROUP BY lat, lon, layer, shape_no, polygon_no
HAVING max(ring_no) = 1
