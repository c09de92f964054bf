-- uses: parsed_records
WITH states AS (
    SELECT record_id, snapshot_date, event_date, lat, lon, kind, unit_code
    FROM parsed_records
    WHERE dataset = 'crime' AND reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY record_id, snapshot_date
        ORDER BY event_date, lat, lon, kind NULLS FIRST, unit_code NULLS FIRST) = 1
), changes AS (
    FROM states
    QUALIFY (event_date, lat, lon, kind, unit_code) IS DISTINCT FROM
        lag((event_date, lat, lon, kind, unit_code)) OVER (PARTITION BY record_id ORDER BY snapshot_date)
)
SELECT record_id, row_number() OVER history AS version_no, snapshot_date AS valid_from,
       lead(snapshot_date) OVER history AS valid_to, event_date, lat, lon, kind AS categorie,
       unit_code AS pdq
FROM changes
WINDOW history AS (PARTITION BY record_id ORDER BY snapshot_date)
