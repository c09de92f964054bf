-- uses: curated_events, first_matches
SELECT e.*, shape_no AS area_ord, code AS borough_code, name AS borough_name
FROM curated_events e
LEFT JOIN (FROM first_matches WHERE layer = 'current') USING (lat, lon)
