-- uses: enriched_events
SELECT dataset, borough_code, kind, count(*) AS event_count,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset, borough_code) AS area_share,
       area_share / (sum(count(*)) OVER (PARTITION BY dataset, kind)
                     / sum(count(*)) OVER (PARTITION BY dataset)) AS concentration,
       rank() OVER (PARTITION BY dataset, borough_code ORDER BY count(*) DESC) AS kind_rank
FROM enriched_events
WHERE borough_code IS NOT NULL
GROUP BY dataset, borough_code, kind
