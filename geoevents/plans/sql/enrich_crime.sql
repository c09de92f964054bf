-- uses: enriched_events
SELECT kind AS categorie, detail AS quart, unit_code AS pdq, event_date, lat, lon, year, month,
       borough_code, borough_name, bin_x, bin_y, bin_id
FROM enriched_events
WHERE dataset = 'crime'
