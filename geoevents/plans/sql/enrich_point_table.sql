-- uses: parsed_records, edge_bands, shapes
WITH points AS (
    FROM parsed_records WHERE dataset = 'accidents' AND abs(lat) <= 90 AND abs(lon) <= 180
), odd_rings AS (
    SELECT lat, lon, layer, shape_no, polygon_no, ring_no
    FROM (SELECT DISTINCT lat, lon FROM points)
    JOIN edge_bands ON band = floor(lat * 2000)::BIGINT AND layer = 'current'
    WHERE (y1 > lat) != (y2 > lat) AND lon < (x2 - x1) * (lat - y1) / (y2 - y1) + x1
    GROUP BY ALL
    HAVING count(*) % 2 = 1
), winners AS (
    SELECT DISTINCT ON (lat, lon) lat, lon, layer, shape_no
    FROM odd_rings
    GROUP BY lat, lon, layer, shape_no, polygon_no
    HAVING max(ring_no) = 1
    ORDER BY shape_no
)
SELECT record_id, lat, lon, strftime(event_date, '%Y') AS year, strftime(event_date, '%m') AS month,
       code AS borough_code, name AS borough_name,
       floor((lon + 180) / 0.01::DOUBLE)::BIGINT AS bin_x,
       floor((lat + 90) / 0.01::DOUBLE)::BIGINT AS bin_y, 'bin_' || bin_x || '_' || bin_y AS bin_id
FROM points
LEFT JOIN winners USING (lat, lon)
LEFT JOIN shapes USING (layer, shape_no)
