-- uses: curated_events, edge_bands
WITH odd_rings AS (
    SELECT lat, lon, shape_no, code, polygon_no, ring_no
    FROM (SELECT DISTINCT lat, lon FROM curated_events)
    JOIN edge_bands ON band = floor(lat * 2000)::BIGINT AND layer = 'zones'
    WHERE (y1 > lat) != (y2 > lat) AND lon < (x2 - x1) * (lat - y1) / (y2 - y1) + x1
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT DISTINCT ON (lat, lon) lat, lon, shape_no AS zone_id, code AS zone_code
FROM odd_rings
GROUP BY lat, lon, shape_no, code, polygon_no
HAVING max(ring_no) = 1
ORDER BY shape_no
