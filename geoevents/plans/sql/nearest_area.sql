-- uses: enriched_events, edges
WITH places AS (
    SELECT lat, lon, count(*) AS event_count FROM enriched_events WHERE area_ord IS NULL GROUP BY ALL
), offsets AS (
    SELECT lat, lon, event_count, shape_no, code,
           (lon - x1) * 78000 AS px, (lat - y1) * 111000 AS py,
           (x2 - x1) * 78000 AS dx, (y2 - y1) * 111000 AS dy,
           least(greatest((px * dx + py * dy) / nullif(dx * dx + dy * dy, 0), 0), 1) AS t
    FROM places LEFT JOIN (FROM edges WHERE layer = 'current') ON true
), gaps AS (
    SELECT lat, lon, event_count, shape_no, code,
           sqrt(min((px - t * dx) * (px - t * dx) + (py - t * dy) * (py - t * dy))) AS gap
    FROM offsets
    GROUP BY ALL
), tied AS (
    FROM gaps QUALIFY gap IS NULL OR gap <= min(gap) OVER (PARTITION BY lat, lon) + 0.001
)
SELECT lat, lon, event_count, min(shape_no) AS area_ord, first(code ORDER BY shape_no) AS borough_code,
       if(min(gap) < 0.01, 0, min(gap)) AS distance_m
FROM tied
GROUP BY ALL
