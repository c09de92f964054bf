-- uses: containment, shapes, curated_events
SELECT lat, lon, shape_no AS area_ord, code AS borough_code, event_count,
       count(*) OVER place AS area_count, shape_no = min(shape_no) OVER place AS is_first
FROM containment
JOIN shapes USING (layer, shape_no)
JOIN (SELECT lat, lon, count(*) AS event_count FROM curated_events GROUP BY ALL) USING (lat, lon)
WHERE layer = 'current'
WINDOW place AS (PARTITION BY lat, lon)
