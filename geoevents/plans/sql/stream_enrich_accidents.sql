-- uses: parsed_records, enrich_accidents
SELECT record_id, snapshot_date, kind AS gravite, event_date, lat, lon, borough_code, borough_name, bin_id
FROM parsed_records
JOIN (SELECT DISTINCT lat, lon, borough_code, borough_name, bin_id FROM enrich_accidents) USING (lat, lon)
WHERE dataset = 'accidents' AND reason IS NULL
