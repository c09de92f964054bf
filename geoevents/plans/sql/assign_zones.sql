-- uses: clean_crime, first_zones
SELECT event_date, pdq, lat, lon, categorie, zone_id, zone_code
FROM clean_crime
LEFT JOIN first_zones USING (lat, lon)
