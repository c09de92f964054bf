-- uses: enriched_events
SELECT kind AS gravite, unit_code AS cd_muncp, event_date, lat, lon, detail AS mrc, year, month,
       borough_code, borough_name, bin_x, bin_y, bin_id
FROM enriched_events
WHERE dataset = 'accidents'
