-- uses: enriched_events
SELECT dataset, unit_code, borough_code, count(*) AS event_count,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset, unit_code) AS unit_share,
       borough_code IS NOT NULL AND row_number() OVER (PARTITION BY dataset, unit_code
           ORDER BY borough_code IS NULL, count(*) DESC, borough_code) = 1 AS is_main
FROM enriched_events
GROUP BY dataset, unit_code, borough_code
