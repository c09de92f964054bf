-- uses: curated_events
SELECT kind AS categorie, detail AS quart, unit_code AS pdq, event_date, lat, lon, year, month
FROM curated_events
WHERE dataset = 'crime'
