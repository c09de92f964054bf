-- uses: enriched_events, parsed_records
WITH earlier_shifts AS (
    SELECT (kind, unit_code, event_date, lat, lon) AS event, min(detail) AS shift
    FROM parsed_records
    WHERE dataset = 'crime' AND reason IS NULL
      AND snapshot_date < (SELECT max(snapshot_date) FROM raw_crime)
    GROUP BY ALL
)
SELECT kind AS categorie, if(event IS NULL, detail, shift) AS quart, unit_code AS pdq, event_date,
       lat, lon, year, month, borough_code, borough_name, bin_x, bin_y, bin_id,
       event IS NULL AS is_new, bool_or(event IS NULL) OVER (PARTITION BY period) AS month_changed
FROM enriched_events
LEFT JOIN earlier_shifts ON event IS NOT DISTINCT FROM (kind, unit_code, event_date, lat, lon)
WHERE dataset = 'crime'
