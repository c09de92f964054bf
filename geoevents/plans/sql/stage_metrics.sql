-- uses: parsed_records, enriched_events
SELECT d.dataset, r.*, e.*
FROM (VALUES ('crime'), ('accidents')) d(dataset),
LATERAL (SELECT count(*) AS raw_rows, count(*) - count(reason) AS valid_rows
         FROM parsed_records WHERE dataset = d.dataset) r,
LATERAL (SELECT count(*) AS row_count, count(*) AS rows_joined, count(area_ord) AS rows_matched,
                count(borough_code) AS rows_coded
         FROM enriched_events WHERE dataset = d.dataset) e
