-- uses: parsed_records
SELECT dataset, kind, unit_code, event_date, lat, lon, count(*) AS raw_rows,
       count(DISTINCT record_id) AS records, count(DISTINCT snapshot_date) AS snapshots,
       min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot,
       count(DISTINCT [detail]) AS variants
FROM parsed_records
WHERE reason IS NULL
GROUP BY ALL
HAVING count(*) > 1
