-- uses: curated_events
SELECT kind AS gravite, unit_code AS cd_muncp, event_date, lat, lon, detail AS mrc, year, month
FROM curated_events
WHERE dataset = 'accidents'
