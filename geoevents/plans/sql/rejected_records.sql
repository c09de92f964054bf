-- uses: parsed_records
SELECT dataset, record_id, snapshot_date, date_text, lat_text, lon_text, reason
FROM parsed_records
WHERE reason IS NOT NULL
