-- uses: enriched_events, first_matches
SELECT borough_code AS old_code, code AS new_code, sum(is_crime)::BIGINT AS crimes,
       sum(is_accident)::BIGINT AS accidents, borough_code IS DISTINCT FROM code AS moved
FROM enriched_events
LEFT JOIN (FROM first_matches WHERE layer = 'revised') USING (lat, lon)
GROUP BY borough_code, code
