SELECT strftime(snapshot_date, 'raw/crime/%Y-%m/crime-%Y-%m-%d.ndjson') AS snapshot_path,
       strftime(snapshot_date, '%Y-%m') AS ingest_month, * EXCLUDE (snapshot_date)
FROM raw_crime
