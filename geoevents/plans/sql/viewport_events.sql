-- uses: enriched_events
SELECT dataset, kind, unit_code, event_date, lat, lon, year, month, borough_code, bin_id
FROM enriched_events
WHERE lat BETWEEN 45.48 AND 45.58 AND lon BETWEEN -73.68 AND -73.52
  AND period BETWEEN '2024-11' AND '2025-04'
