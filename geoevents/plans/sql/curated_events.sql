-- uses: parsed_records
SELECT dataset, kind, unit_code, event_date, lat, lon,
       min(detail) AS detail, min(snapshot_date) AS arrival,
       strftime(event_date, '%Y') AS year, strftime(event_date, '%m') AS month,
       strftime(event_date, '%Y-%m') AS period,
       floor((lon + 180) / 0.0025::DOUBLE)::BIGINT AS bin_x,
       floor((lat + 90) / 0.0025::DOUBLE)::BIGINT AS bin_y,
       'bin_' || bin_x || '_' || bin_y AS bin_id,
       (dataset = 'crime')::INT AS is_crime, (dataset = 'accidents')::INT AS is_accident
FROM parsed_records
WHERE reason IS NULL
GROUP BY dataset, kind, unit_code, event_date, lat, lon
